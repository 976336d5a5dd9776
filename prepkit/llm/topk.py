"""Exact top-k search by inner product, with a pivot table.

For integer vectors the inner product follows from norms and distance:
2 q.x = |q|^2 + |x|^2 - |q - x|^2.  Distances to a few pivots are computed once for
every vector; by the triangle inequality the largest difference of two vectors'
pivot distances is a lower bound of their distance, so it caps their product.
Candidates with the highest caps are evaluated first.  Their k-th best product is a
floor: what can't reach it can't enter the result, and the search stops there.

Vectors lie in blocks of bounded size, each with vectors that share their nearest
pivot.  A query searches its own block first.  With the floor found there it
goes on to those blocks only whose range of pivot distances lets them reach it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.session import checkpoint_root, table_path

PIVOTS = 24
#: Vectors per block, and queries that meet a block in one task.
BLOCK_ROWS, QUERY_ROWS = 8192, 4096
#: Queries that are compared with a block at a time, and candidates of each that are evaluated first.
STEP_QUERIES, STEP = 128, 256


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _search_block(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The candidates of a block that may be among the k best of its visiting queries, at most k for each."""
    queries, block = rows[rows["visits"]], rows[~rows["visits"]].sort_values("vec_id", kind="stable")
    found = [pd.DataFrame({"query_row": [], "query_id": [], "vec_id": [], "score": []}).astype("int64")]
    if queries.empty or block.empty:
        return found[0]
    vectors, table = _matrix(block["vector"]), np.ascontiguousarray(_matrix(block["pivots"]).T)
    norms, ids, own = (vectors ** 2).sum(axis=1), block["vec_id"].to_numpy(), block["row"].to_numpy()
    for start in range(0, len(queries), STEP_QUERIES):
        some = queries.iloc[start:start + STEP_QUERIES]
        sought, pivots = _matrix(some["vector"]), _matrix(some["pivots"])
        apart = np.zeros((len(some), len(ids)))
        for column, distance in zip(table, pivots.T):
            np.maximum(apart, np.abs(column - distance[:, None]), out=apart)
        # Half a unit more than exact, against rounding of the distances; products are whole numbers.
        cap = (norms + (sought ** 2).sum(axis=1)[:, None] - np.maximum(apart - 1e-6, 0) ** 2) / 2 + 0.5
        cap[some["row"].to_numpy()[:, None] == own] = -np.inf
        floor = some["floor"].to_numpy()
        if len(ids) > STEP >= k:
            first = np.argpartition(-cap, STEP, axis=1)[:, :STEP]
            scores = np.where(np.take_along_axis(cap, first, axis=1) > -np.inf,
                              np.einsum("qcd,qd->qc", vectors[first], sought), -np.inf)
            floor = np.maximum(floor, np.partition(scores, STEP - k, axis=1)[:, STEP - k])
        open_ = (cap >= floor[:, None]) & (cap > -np.inf)
        needed = np.flatnonzero(open_.any(axis=0))
        scores = sought @ vectors[needed].T
        query, at = np.nonzero(open_[:, needed] & (scores >= floor[:, None]))
        score = scores[query, at]
        # Positions follow the ids, so equal scores keep the smaller id.
        order = np.lexsort((at, -score, query))
        query, at, score = query[order], needed[at[order]], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append(pd.DataFrame({"query_row": some["row"].to_numpy()[query[best]], "query_id": some["vec_id"].to_numpy()[query[best]],
                                   "vec_id": ids[at[best]], "score": score[best].astype(np.int64)}))
    return pd.concat(found)


def top_k(vectors: DataFrame, queries: str, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The k highest inner products of each query with every other row.

    ``queries`` is a condition on the rows of ``vectors`` that are queries; ``vector_col`` holds whole numbers, small
    enough that products stay below 2^53.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to
    the smaller id, and a query with fewer candidates gets them all.  Rows with a NULL id, a NULL or empty vector
    or a NULL component take no part; shorter vectors count as padded with zeros.  A repeated id is
    searched for once per row.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    whole = F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & ~F.exists(vector_col, lambda x: x.isNull())
    rows = vectors.where(whole).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<long>").alias("vector"),
        F.expr(queries).alias("is_query"), F.monotonically_increasing_id().alias("row"))
    size = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector")))
    chosen = [r["v"] for r in rows.select(padded.alias("v"), F.xxhash64("vec_id").alias("h"))
                       .orderBy("h", "v").limit(PIVOTS).collect()]
    pivots = np.array(chosen, np.float64).reshape(len(chosen), size)

    @F.pandas_udf("array<double>")
    def distances(vector: pd.Series) -> pd.Series:
        x = _matrix(vector)
        return pd.Series(list(np.sqrt(np.stack([((x - p) ** 2).sum(axis=1) for p in pivots], axis=1))))

    table = rows.withColumn("vector", padded).withColumn("pivots", distances("vector")) \
        .withColumn("cell", (F.array_position("pivots", F.array_min("pivots")) - 1).cast("int")).checkpoint()
    # One row for each pivot: how many vectors it is nearest to, and the range of their distances to each pivot.
    places = range(len(chosen))
    cells = {r["cell"]: r for r in table.groupBy("cell").agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda t, x: t + x * x)).alias("norm"),
        F.array(*[F.min(F.get("pivots", F.lit(i))) for i in places]).alias("low"),
        F.array(*[F.max(F.get("pivots", F.lit(i))) for i in places]).alias("high")).collect()}
    if not cells:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    blocks, total = {}, 0
    for cell, r in sorted(cells.items()):
        blocks[cell] = (total, r["n"] // BLOCK_ROWS + 1)
        total += blocks[cell][1]
    first, number = (F.get(F.lit([blocks.get(i, (0, 1))[j] for i in places]), "cell") for j in (0, 1))
    crowds = table.where("is_query").count() // QUERY_ROWS + 1
    columns = ["row", "vec_id", "vector", "pivots"]
    placed = table.withColumn("block", (first + F.pmod(F.xxhash64("row"), number)).cast("int"))
    waiting = placed.select(*columns, F.lit(False).alias("visits"), F.lit(0.0).alias("floor"), "block")
    crowd = F.pmod(F.xxhash64("row"), F.lit(crowds)).cast("int").alias("crowd")
    every_crowd = F.explode(F.sequence(F.lit(0), F.lit(crowds - 1))).alias("crowd")
    found = "query_row long, query_id long, vec_id long, score long"

    def search(visiting: DataFrame) -> DataFrame:
        return waiting.select("*", every_crowd).unionByName(visiting.select(*waiting.columns, crowd)) \
            .groupBy("block", "crowd").applyInPandas(lambda group: _search_block(group, k), found)

    queries = placed.where("is_query").withColumn("visits", F.lit(True))
    at_home = search(queries.withColumn("floor", F.lit(float("-inf")))).checkpoint()
    floors = at_home.groupBy(F.col("query_row").alias("row")).agg(
        F.when(F.count("*") == k, F.min("score")).cast("double").alias("floor"))

    @F.pandas_udf("array<int>")
    def reachable(vector: pd.Series, pivots: pd.Series, floor: pd.Series, home: pd.Series) -> pd.Series:
        """The blocks other than the query's own that may hold a product of at least its floor."""
        own, norm, open_ = _matrix(pivots), (_matrix(vector) ** 2).sum(axis=1), [[] for _ in floor]
        for cell, r in cells.items():
            apart = np.maximum(np.array(r["low"]) - own, own - np.array(r["high"])).max(axis=1)
            cap = (norm + r["norm"] - np.maximum(apart - 1e-6, 0) ** 2) / 2 + 0.5
            start, count = blocks[cell]
            for i in np.flatnonzero(cap >= floor.to_numpy()):
                open_[i].extend(b for b in range(start, start + count) if b != home.iloc[i])
        return pd.Series(open_)

    onwards = queries.join(floors, "row", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf")))) \
        .withColumn("block", F.explode(reachable("vector", "pivots", "floor", "block")))
    best = at_home.unionByName(search(onwards))
    # At most k rows per query and block remain.
    ordered = best.groupBy("query_row", "query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, k).alias("best"))
    return ordered.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.below")).alias("score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of ``embeddings``, components taken in steps of 1/64."""
    component = F.transform("embedding", lambda x: F.when(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(x.cast("double") * 64)))
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", component.alias("vector"))
    return top_k(vectors, "vec_id % 20 = 0", 20)
