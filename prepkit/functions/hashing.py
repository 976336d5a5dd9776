"""Deterministic per-row randomness.

A row's draw is a 64-bit hash of a seed and the row's values, so it does not
depend on partitioning, file order or the number of tasks: the same input
and seed give the same draw on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_hash(seed, *cols) -> Column:
    """64-bit hash of a seed (any literal) and the given columns."""
    return F.xxhash64(F.lit(str(seed)), *[column(c) if isinstance(c, str) else c for c in cols])


def uniform01(seed, *cols) -> Column:
    """A uniform draw in (0, 1) derived from :func:`row_hash`."""
    h = row_hash(seed, *cols)
    # Map the signed 64-bit hash onto (0, 1) using its top 53 bits.
    top = F.shiftrightunsigned(h, 11).cast("double")
    return (top + F.lit(0.5)) / F.lit(float(2 ** 53))


def normal01(seed, *cols) -> Column:
    """A standard normal draw by Box-Muller from two independent uniforms."""
    u1 = uniform01(f"{seed}:bm1", *cols)
    u2 = uniform01(f"{seed}:bm2", *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
