"""Keyed lookup against a small reference table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, col: str, ref: DataFrame, ref_key: str, ref_value: str,
           out: str | None = None) -> DataFrame:
    """Attach ``ref_value`` of the reference row whose key equals ``col`` exactly.

    A non-NULL value with no reference row fails the job instead of giving
    NULL.  Whether the reference side is broadcast is left to Spark's size threshold.
    """
    out = out or ref_value
    ref = ref.select(F.col(ref_key).alias("__key"), F.col(ref_value).alias("__value"))
    joined = df.join(ref, F.col(col) == F.col("__key"), "left")
    missing = F.col(col).isNotNull() & F.col("__key").isNull()
    value = F.when(missing, F.raise_error(F.concat(F.lit(f"no {ref_key} in lookup for "), F.col(col).cast("string")))) \
             .otherwise(F.col("__value"))
    return joined.withColumn(out, value).drop("__key", "__value")
