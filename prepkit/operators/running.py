"""Running sums over sorted groups of any size.

A plain window brings a whole group to one task.  Here rows are dealt to range partitions by group and order,
each partition is summed up by itself, and the totals of the partitions before it are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.hashing import column
from prepkit.session import checkpoint_root

RANGE = "_range"


def in_ranges(df: DataFrame, groups: list[str], order: str) -> DataFrame:
    """``df`` in range partitions by ``groups`` and ``order``, with the partition's number as ``_range``."""
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*groups, order).withColumn(RANGE, F.spark_partition_id()).checkpoint()


def running_sums(ranged: DataFrame, groups: list[str], order: str, sums: list[str]) -> DataFrame:
    """Adds ``<column>_before`` for each of ``sums``, its sum over the group's earlier rows, and ``following``, the
    next row's ``order`` and ``sums`` as a struct (NULL for the last).

    ``ranged`` comes from :func:`in_ranges`, or is a part of its rows; ``order`` doesn't repeat within a group.
    """
    entry = F.struct(order, *sums)
    # One row per group and partition.
    totals = ranged.groupBy(RANGE, *groups).agg(F.min(entry).alias("first"), *[F.sum(c).alias(c) for c in sums])
    across = Window.partitionBy(*groups).orderBy(RANGE)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(RANGE, *groups, F.lead("first").over(across).alias("_next"),
                            *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in sums])
    within = Window.partitionBy(RANGE, *groups).orderBy(order)
    so_far = within.rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumns({"following": F.lead(entry).over(within)} | {
        f"{c}_before": F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in sums})
    return summed.join(carried, [RANGE, *groups]).withColumns({"following": F.coalesce("following", "_next")} | {
        f"{c}_before": F.col(f"{c}_before") + F.col(f"_{c}") for c in sums}).drop("_next", *[f"_{c}" for c in sums])


def with_rank(df: DataFrame, groups: list[str], order: list[str], out: str) -> DataFrame:
    """Adds each row's place in its group by ``order``, from 0.

    Rows that ``order`` doesn't tell apart follow each other in any order, so even a group of equal rows is dealt to
    many tasks.
    """
    checkpoint_root(df.sparkSession)
    place = F.struct(*[column(c) for c in order], F.monotonically_increasing_id())
    # Written first, so that a row keeps its number if a task is repeated.
    placed = df.withColumns({"_place": place, "_one": F.lit(1)}).checkpoint()
    summed = running_sums(in_ranges(placed, groups, "_place"), groups, "_place", ["_one"])
    return summed.withColumn(out, F.col("_one_before")).drop("_place", "_one", "_one_before", "following", RANGE)
