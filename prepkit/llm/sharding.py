"""Shards that each hold the whole table's mixture of sources.

Proportional stratified interleaving: rows are shuffled within their source and
get a fractional rank there, (rank + 1/2) / rows of the source.  Sorting all rows
by it spreads every source evenly over the order, so cutting the order into equal
stretches gives each shard every source in proportion, and row counts at most one
apart.

Ranks are exact, yet no source and no table is sorted in one task: rows fall into
cells by the value they are sorted by, cells are counted, and a row's rank is its
place in its cell plus the rows of the cells before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.session import checkpoint_root, table_path

#: Rows that a cell holds on average.
CELL_ROWS = 20_000


def _cells_before(cells: DataFrame, group: list[str]) -> DataFrame:
    """``cells`` (group, cell, n) with the rows of the group's earlier cells; one row per CELL_ROWS rows."""
    order = Window.partitionBy(*group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    return cells.withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0)))


def interleave(df: DataFrame, stratum: Column, identity: list[Column], shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    ``identity`` are the expressions that tell rows apart; rows equal in them are interchangeable and are ranked
    as one with a multiplicity, so any number of equal rows costs one.  NULL strata form one.  The result depends on
    the rows and the seed only.  An empty table stays empty; columns named ``shard`` or ``slot`` are replaced.
    """
    checkpoint_root(df.sparkSession)
    hashed = F.xxhash64(F.lit(seed), *identity)
    # All own columns travel as one, so that their names can't clash with those made here.
    keyed = df.select(F.struct(*df.columns).alias("row"), F.xxhash64(stratum).alias("_stratum"), hashed.alias("_hash"))
    strata = keyed.groupBy("_stratum").agg(F.count("*").alias("rows"))
    total = strata.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

    # Place within the stratum, by hash: the cell is the hash's share of its range.
    cell = F.floor((F.col("_hash") / F.lit(2.0 ** 64) + 0.5) * (F.floor(F.col("rows") / CELL_ROWS) + 1))
    unique = keyed.groupBy("row", "_stratum", "_hash").agg(F.count("*").alias("copies")) \
        .join(strata, "_stratum").withColumn("cell", cell)
    before = _cells_before(unique.groupBy("_stratum", "cell").agg(F.sum("copies").alias("n")), ["_stratum"]).drop("n")
    earlier = Window.partitionBy("_stratum", "cell").orderBy("_hash", "row").rowsBetween(Window.unboundedPreceding, -1)
    ranked = unique.join(before, ["_stratum", "cell"]) \
        .withColumn("rank", F.col("before") + F.coalesce(F.sum("copies").over(earlier), F.lit(0))) \
        .withColumn("rank", F.explode(F.sequence("rank", F.col("rank") + F.col("copies") - 1))) \
        .withColumn("fraction", (F.col("rank") + 0.5) / F.col("rows")) \
        .select("row", "_stratum", "rank", "fraction",
                F.floor(F.col("fraction") * F.lit(total // CELL_ROWS + 1)).alias("cell")).checkpoint()

    # Place in the whole order, by fraction.
    before = _cells_before(ranked.groupBy("cell").agg(F.count("*").alias("n")), []).drop("n")
    order = Window.partitionBy("cell").orderBy("fraction", "_stratum", "rank")
    place = F.col("before") + F.row_number().over(order) - 1
    return ranked.join(before, "cell").withColumn("place", place) \
        .withColumn("shard", F.expr(f"int(place * {shards} div {max(total, 1)})")) \
        .withColumn("slot", F.col("place") - F.expr(f"(cast(shard as long) * {total} + {shards - 1}) div {shards}")) \
        .select(*[f"row.`{c}`" for c in df.columns if c not in ("shard", "slot")], "shard", "slot")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Deals all ``documents`` out to shards of equal row counts and equal mixture of sources.

    ``size`` is what a document takes in a shard: its UTF-8 bytes and a header of 16.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", "source", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    dealt = interleave(docs, F.col("source"), [F.col("doc_id"), F.col("size"), F.col("text_crc32")], shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
