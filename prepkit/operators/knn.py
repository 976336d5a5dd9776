"""k-nearest-neighbour scoring without comparing every test row to every
training row.

1. **Blocks.** Training and test rows are dealt to blocks of bounded size, ordered
   by their 0/1 indicators and then along a Z-order curve through the numeric
   features, so that near rows mostly share a block.  Of training rows that are equal
   in all features only the first k stay, as no other can be among the k nearest.
2. **Own block.** Each test row's k nearest training rows of its own block are found
   with NumPy.  The k-th tells how far a nearer row of another block can lie.
3. **Other blocks.** Only test rows with another block within that distance visit it,
   and a window keeps the k best of all blocks visited.  The blocks' bounds, a few numbers for
   each, tell which ones these are.

Ties in distance are broken by the training rows' identifying columns, so
the result does not depend on partitioning.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.hashing import column
from prepkit.operators.models import numbers
from prepkit.session import checkpoint_root, saved

# Ship this module's task functions by value, so executors need not have the
# package installed.
try:
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

#: Rows of a block, about.
BLOCK_ROWS = 50_000
#: Neighbouring training rows that are ruled out together, and test rows that are searched for together.
LEAF_ROWS, GROUP_ROWS = 128, 32
#: Bits of each numeric feature that order rows along the curve.
CURVE_BITS = 8


def _on_curve(num: str, d: int) -> Column:
    """A row's place on a Z-order curve through the unit cube; rows outside count as on its face."""
    bits = min(CURVE_BITS, 62 // d)
    steps = [F.greatest(F.lit(0), F.least(F.lit(2 ** bits - 1), F.floor(F.col(num)[i] * 2 ** bits))).cast("long")
             for i in range(d)]
    place = F.lit(0).cast("long")
    for bit in range(bits):
        for i, step in enumerate(steps):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1).cast("long")), bit * d + i))
    return place


def _as_points(df: DataFrame, num_cols: list[str], cat_cols: list[str], *others: Column) -> DataFrame:
    """``others``, the numeric features, and the places of the indicators that are set as the name of the cell."""
    cell = F.array_join(F.transform(numbers(df, cat_cols), lambda x, i: F.when(x != 0, i.cast("string"))), ",")
    return df.select(*others, numbers(df, num_cols).alias("num"), cell.alias("cell"))


def knn_scores(train: DataFrame, test: DataFrame, id_cols: list[str], num_cols: list[str],
               cat_cols: list[str], label: str, k: int = 7, exact: bool = True,
               keep: list[str] | None = None) -> DataFrame:
    """(``keep`` columns, by default ``id_cols``, actual, score, predicted): one row per test row.

    score is the share of label 1 among the k nearest training rows
    (Euclidean over ``num_cols`` + ``cat_cols``, which may be arrays), ties
    broken by the training rows' ``id_cols``, then label 0 first; predicted =
    score > 0.5.  Test rows may share their ids.  With ``exact=False`` only
    a test row's own block is searched (the training prior is its score when
    no training row is there).
    """
    checkpoint_root(train.sparkSession)
    d = len(num_cols)
    tids = [f"tid{i}" for i in range(len(id_cols))]
    tr = _as_points(train, num_cols, cat_cols, *[column(c).alias(t) for c, t in zip(id_cols, tids)],
                 column(label).cast("double").alias("y"))
    # Numbered once and kept, so that each test row stays one query however often the table is read.
    te = saved(_as_points(test, num_cols, cat_cols, F.monotonically_increasing_id().alias("q"),
                          F.struct(*[column(c) for c in keep or id_cols]).alias("kept"),
                          column(label).cast("double").alias("actual")), "test_rows")
    equal = Window.partitionBy("cell", "num").orderBy(*tids, "y")
    first = tr.withColumn("rn", F.row_number().over(equal)).where(F.col("rn") <= k).drop("rn")
    blocks = -(-(train.count() + te.count()) // BLOCK_ROWS)
    placed = first.unionByName(te.select("q", "num", "cell"), allowMissingColumns=True) \
        .withColumn("place", _on_curve("num", d)) \
        .repartitionByRange(max(1, blocks), "cell", "place", F.xxhash64("q", *tids)) \
        .withColumn("block", F.spark_partition_id()).checkpoint()
    bounds = _Bounds.of(placed) if exact else None
    own = placed.mapInArrow(lambda batches: _search_own_block(batches, bounds, k),
                            "q long, score double, reach double, blocks array<int>, num array<double>, cell string, place long")
    if exact:
        own = own.checkpoint()
        visits = own.where("blocks is not null").select(F.explode("blocks").alias("block"), "q", "reach", "num", "cell", "place")
        types = {f.name: f.dataType.simpleString() for f in tr.schema}
        found = placed.where("q is null").groupBy("block").cogroup(visits.groupBy("block")).applyInArrow(
            lambda rows, queries: _search_visitors(rows, queries, tids, k),
            ", ".join(["q long", "d2 double", *[f"{t} {types[t]}" for t in tids], "y double"]))
        best = Window.partitionBy("q").orderBy("d2", *tids, "y")
        scores = own.where("blocks is null").select("q", "score").unionByName(
            found.withColumn("rn", F.row_number().over(best)).where(F.col("rn") <= k).groupBy("q").agg(F.avg("y").alias("score")))
    else:
        prior = tr.agg(F.avg("y")).first()[0]
        scores = own.select("q", F.coalesce("score", F.lit(prior).cast("double")).alias("score"))
    return te.select("q", "kept", "actual").join(scores, "q", "left").select(
        "kept.*", F.col("actual").cast("int").alias("actual"), "score", (F.col("score") > 0.5).cast("int").alias("predicted"))


class _Points:
    """Rows of a block in the order of the curve, cut into runs of one cell."""

    def __init__(self, rows: pa.Table, run: int):
        cells = rows["cell"].combine_chunks().dictionary_encode()
        codes = cells.indices.to_numpy(zero_copy_only=False)
        self.cells = [{int(i) for i in name.split(",") if i} for name in cells.dictionary.to_pylist()]
        self.order = np.lexsort((rows["place"].to_numpy(), codes))
        num = rows["num"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        self.num, codes = num.reshape(len(rows), -1)[self.order], codes[self.order]
        first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        self.starts = np.concatenate([np.arange(a, b, run) for a, b in zip(first, np.r_[first[1:], len(rows)])])
        self.ends, self.codes = np.r_[self.starts[1:], len(rows)], codes[self.starts]
        self.low, self.high = (f.reduceat(self.num, self.starts) for f in (np.minimum, np.maximum))


def _gap(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from points (or boxes, as a pair of corners) to boxes."""
    return (np.maximum(np.maximum(low - x[-1], x[0] - high), 0) ** 2).sum(axis=-1)


def _widened(reach):
    """A little more than ``reach``, so that rounding rules nothing out."""
    return reach * (1 + 1e-9) + 1e-12


def _nearest(rows: pa.Table, queries: pa.Table, tids: list[str], k: int, reach: np.ndarray | None = None):
    """(query, row, squared distance) of each query's k nearest rows up to its ``reach``, by query and distance."""
    # Equally near rows go by their ids.
    rank = np.empty(len(rows), np.int64)
    rank[pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in [*tids, "y"]], null_placement="at_start").to_numpy()] = np.arange(len(rows))
    near, seek = _Points(rows, LEAF_ROWS), _Points(queries, GROUP_ROWS)
    sizes, apart_by_cell, found = near.ends - near.starts, {}, []
    for start, end, code, low, high in zip(seek.starts, seek.ends, seek.codes, seek.low, seek.high):
        if code not in apart_by_cell:
            apart_by_cell[code] = np.array([len(seek.cells[code] ^ cell) for cell in near.cells], float)[near.codes]
        apart = _gap((low, high), near.low, near.high) + apart_by_cell[code]
        x = seek.num[start:end]

        def distances(leaves):
            at = np.concatenate([np.arange(near.starts[i], near.ends[i]) for i in leaves])
            d2 = np.zeros((len(x), len(at)))
            for i in range(x.shape[1]):
                diff = near.num[at, i] - x[:, i, None]
                d2 += diff * diff
            return at, d2 + np.repeat(apart_by_cell[code][leaves], sizes[leaves])

        closest = np.argsort(apart, kind="stable")
        d2 = distances(closest[:np.searchsorted(np.cumsum(sizes[closest]), k) + 1])[1]
        limit = np.partition(d2, k - 1, axis=1)[:, k - 1] if d2.shape[1] >= k else np.full(len(x), np.inf)
        if reach is not None:
            limit = np.minimum(limit, _widened(reach[seek.order[start:end]]))
        leaves = np.flatnonzero(apart <= _widened(limit.max()))
        if not len(leaves):
            continue
        at, d2 = distances(leaves)
        if d2.shape[1] > k:
            # So that only the nearest rows and those as near as the last of them are left to sort.
            limit = np.minimum(limit, np.partition(d2, k - 1, axis=1)[:, k - 1])
        q, r = np.nonzero(d2 <= limit[:, None])
        row, d2 = near.order[at[r]], d2[q, r]
        by = np.lexsort((rank[row], d2, q))
        q = q[by]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((seek.order[start:end][q[best]], row[by][best], d2[by][best]))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


@dataclass
class _Bounds:
    """Per block: its number, its training rows, their bounds, and which indicators some or all of them have."""

    block: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    some: np.ndarray
    every: np.ndarray

    @classmethod
    def of(cls, placed: DataFrame) -> _Bounds:
        found = placed.where("q is null").mapInArrow(
            _bounds, "block int, n long, low array<double>, high array<double>, some array<int>, every array<int>").collect()
        width = 1 + max((i for r in found for i in r["some"]), default=-1)
        some, every = np.zeros((2, len(found), width), bool)
        for i, r in enumerate(found):
            some[i, r["some"]] = every[i, r["every"]] = True
        return cls(*[np.array([r[c] for r in found]) for c in ("block", "n", "low", "high")], some, every)

    def within(self, cell: set[int], x: np.ndarray, reach: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """For each point of a cell the blocks that may hold rows up to its ``reach``."""
        known = [i for i in cell if i < self.some.shape[1]]
        lacking = len(cell) - self.some[:, known].sum(axis=1)
        apart = lacking + self.every.sum(axis=1) - self.every[:, known].sum(axis=1)
        for i in np.flatnonzero(np.isinf(reach)):
            # Too few rows were found to tell: enough of them lie no farther than the far corners of some blocks.
            far = (np.maximum(np.abs(x[i] - self.low), np.abs(x[i] - self.high)) ** 2).sum(axis=1) + len(cell) \
                - self.every[:, known].sum(axis=1) + self.some.sum(axis=1) - self.some[:, known].sum(axis=1)
            by = np.argsort(far)
            reach[i] = far[by[min(np.searchsorted(np.cumsum(self.rows[by]), k), len(by) - 1)]]
        some = np.flatnonzero(apart <= _widened(reach.max(initial=0)))
        for point, limit in zip(x, _widened(reach)):
            yield self.block[some[_gap((point,), self.low[some], self.high[some]) + apart[some] <= limit]]


def _bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bounds of one partition's rows."""
    n, low, high, cells = 0, np.inf, -np.inf, set()
    for batch in batches:
        if batch.num_rows:
            num = batch.column("num").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            n, low, high = n + len(num), np.minimum(low, num.min(axis=0)), np.maximum(high, num.max(axis=0))
            cells.update(batch.column("cell").unique().to_pylist())
            block = batch.column("block")[0].as_py()
    if n:
        sets = [{int(i) for i in cell.split(",") if i} for cell in cells]
        yield pa.RecordBatch.from_pylist([{"block": block, "n": n, "low": low.tolist(), "high": high.tolist(),
                                           "some": sorted(set.union(*sets)), "every": sorted(set.intersection(*sets))}],
                                         pa.schema([("block", pa.int32()), ("n", pa.int64()), ("low", pa.list_(pa.float64())),
                                                    ("high", pa.list_(pa.float64())), ("some", pa.list_(pa.int32())),
                                                    ("every", pa.list_(pa.int32()))]))


def _search_own_block(batches: Iterator[pa.RecordBatch], bounds: _Bounds | None, k: int) -> Iterator[pa.RecordBatch]:
    """Each test row of a partition with its score there, or with the blocks that must be searched to know it."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    rows, queries = table.filter(pc.is_null(table["q"])), table.filter(pc.is_valid(table["q"]))
    if not len(queries):
        return
    score, reach, blocks = np.full(len(queries), np.nan), np.full(len(queries), np.inf), [None] * len(queries)
    if len(rows):
        q, row, d2 = _nearest(rows, queries, [c for c in rows.column_names if c.startswith("tid")], k)
        n = np.bincount(q, minlength=len(queries))
        score = np.bincount(q, rows["y"].to_numpy()[row], len(queries)) / n
        np.maximum.at(farthest := np.zeros(len(queries)), q, d2)
        reach[n >= k] = farthest[n >= k]
    if bounds is not None and len(bounds.block):
        own, points = table["block"][0].as_py(), _Points(queries, GROUP_ROWS)
        for start, end, code in zip(points.starts, points.ends, points.codes):
            at = points.order[start:end]
            limits = reach[at]
            for i, near in zip(at, bounds.within(points.cells[code], points.num[start:end], limits, k)):
                if len(near) and (near != own).any():
                    blocks[i] = near
            reach[at] = limits
    yield from pa.table({"q": queries["q"], "score": pa.array(score, from_pandas=True), "reach": reach,
                         "blocks": pa.array(blocks, pa.list_(pa.int32())), "num": queries["num"], "cell": queries["cell"],
                         "place": queries["place"]}).combine_chunks().to_batches()


def _search_visitors(rows: pa.Table, queries: pa.Table, tids: list[str], k: int) -> pa.Table:
    """The k nearest rows of a block for each test row that visits it."""
    q, row, d2 = _nearest(rows, queries, tids, k, queries["reach"].to_numpy()) if len(rows) and len(queries) else ([], [], [])
    row = pa.array(row, pa.int64())
    return pa.table({"q": queries["q"].take(pa.array(q, pa.int64())), "d2": pa.array(d2, pa.float64()),
                     **{c: rows[c].take(row) for c in [*tids, "y"]}})
