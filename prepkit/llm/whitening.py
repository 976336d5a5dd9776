"""Whitening of embeddings with distributed block matrices.

Rows are centred exactly, indexed and cut into blocks of a ``BlockMatrix``.  Its transpose times itself is the
scatter matrix, a square of the vectors' length, whose eigenvectors are found on the driver.  Multiplying the
centred blocks by the eigenvectors, each over the root of its eigenvalue, gives components that are
uncorrelated and have unit variance.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.session import checkpoint_root, table_path

#: Rows and columns of a block; 1,024 rows of 64 numbers take half a megabyte.
BLOCK_ROWS, BLOCK_COLUMNS = 1024, 1024
RESULT = ("{id} {type}, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def _product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """left x right, the inner dimension dealt to ``splits`` tasks; ``BlockMatrix.multiply`` has no such argument
    in Python and would bring all blocks of a small result to one task."""
    java = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(java, left.rowsPerBlock, right.colsPerBlock)


def _block_rows(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """(row, whitened) for each row of the blocks of a product that is one block wide."""
    for batch in batches:
        for place, block in zip(batch.column(0).to_pylist(), batch.column(1)):
            shape = block["numRows"].as_py(), block["numCols"].as_py()
            order = "C" if block["isTransposed"].as_py() else "F"
            values = block["values"].values.to_numpy().reshape(shape, order=order)
            rows = np.arange(shape[0], dtype=np.int64) + place["_1"] * block_rows
            yield pa.record_batch([pa.array(rows), pa.FixedSizeListArray.from_arrays(
                pa.array(values.ravel()), shape[1]).cast(pa.list_(pa.float64()))], names=["row", "whitened"])


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(i, sums): a task's sums of products of the columns, the last column being all ones."""
    total = None
    for batch in batches:
        if batch.num_rows:
            x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            x = np.column_stack([x, np.ones(len(x))])
            total = x.T @ x + (0 if total is None else total)
    if total is not None:
        yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["i", "sums"])


def _identity_error(projected: DataFrame, n: int, size: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity."""
    sums = np.zeros((size + 1, size + 1))
    parts = projected.select("whitened").mapInArrow(_moments, "i int, sums array<double>")
    for r in parts.select("i", F.posexplode("sums").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).collect():
        sums[r["i"], r["j"]] = r["x"] / n
    means = sums[-1, :-1]
    return float(np.abs(sums[:-1, :-1] - np.outer(means, means) - np.eye(size)).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = 32) -> DataFrame:
    """Whitened components of vectors of whole numbers, one row per vector and component.

    Returns ``id_col``; ``component``, from 1 by falling variance; ``n``, the number of vectors; ``deviation``, the
    exact sum of ``(n * x - sum of x) ** 2`` over the vector's entries (NULL if it exceeds a long); ``whitened``;
    ``explained``, the component's share of the whole variance; and ``identity_error``, how far the covariance of
    the whitened components is from the identity at most.

    A NULL vector or one with a NULL entry takes no part, nor does one whose length isn't the commonest (the
    greater of equally common ones).  Repeated and NULL ids are kept as they are.  Components without variance can't be
    whitened and are left out, so equal vectors, a single vector and an empty table give no rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    id_type = vectors.schema[id_col].dataType.simpleString()
    empty = spark.createDataFrame([], RESULT.format(id=f"`{id_col}`", type=id_type))
    whole = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector")) \
        .where((F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
    length = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return empty
    table = whole.where(F.size("vector") == length["size"]).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    sums = dict(table.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect())
    n = length["count"]

    # A partition's rows are numbered from a multiple of the block size, so that indexes stay small and blocks full.
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    stride = (table.agg(F.max(place)).first()[0] // BLOCK_ROWS + 1) * BLOCK_ROWS
    scaled = F.zip_with("vector", F.lit([sums[i] for i in range(len(sums))]), lambda x, s: x * F.lit(n).cast("long") - s)
    table = table.select("id", (part * F.lit(stride) + place).alias("row"), scaled.alias("scaled"))
    centred = MLUtils.convertVectorColumnsFromML(table.select("row", array_to_vector(
        F.transform("scaled", lambda x: x.cast("double") / n)).alias("vector")), "vector")
    blocks = IndexedRowMatrix(centred).toBlockMatrix(BLOCK_ROWS, BLOCK_COLUMNS)
    splits = max(1, table.rdd.getNumPartitions())
    scatter = _product(blocks.transpose(), blocks, splits).toLocalMatrix().toArray()

    variance, axes = np.linalg.eigh((scatter + scatter.T) / (2 * n))
    variance, axes = variance[::-1], axes[:, ::-1]
    # Variances that are nothing but rounding belong to constant directions.
    size = int((variance[:components] > variance[0] * len(variance) * 1e-14).sum())
    if not size:
        return empty
    weights = axes[:, :size] / np.sqrt(variance[:size])
    weight_blocks = [((i // BLOCK_COLUMNS, 0), Matrices.dense(len(part), size, part.ravel(order="F")))
                     for i in range(0, len(weights), BLOCK_COLUMNS) for part in [weights[i:i + BLOCK_COLUMNS]]]
    whitening = BlockMatrix(spark.sparkContext.parallelize(weight_blocks, 1), BLOCK_COLUMNS, max(size, 1))
    product = _product(blocks, whitening, 1)
    projected = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model) \
        .mapInArrow(functools.partial(_block_rows, block_rows=BLOCK_ROWS), "row long, whitened array<double>").checkpoint()
    error = _identity_error(projected, n, size)

    wide = "decimal(38,0)"
    deviation = F.aggregate("scaled", F.lit(0).cast(wide), lambda total, x: (
        total + (x.cast("decimal(19,0)") * x.cast("decimal(19,0)")).cast(wide)).cast(wide)).try_cast("long")
    explained = F.lit((variance[:size] / variance.sum()).tolist())
    return table.select("id", "row", deviation.alias("deviation")).join(projected, "row") \
        .select("id", "deviation", F.posexplode("whitened").alias("i", "whitened")) \
        .select(F.col("id").alias(id_col), (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                "deviation", "whitened", F.get(explained, "i").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of ``embeddings``, entries taken in steps of 1/64."""
    entry = F.transform("embedding", lambda x: F.when(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(x.cast("double") * 64) + 1_000_000))
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", entry.alias("vector"))
    return whiten(vectors)
