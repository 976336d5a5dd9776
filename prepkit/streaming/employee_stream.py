"""Structured Streaming jobs over the employee extract.

The extract is read as a file stream with its declared schema and NaN
turned into NULL.  Each job keeps its state and progress in a checkpoint
folder under the cluster's shared checkpoint root, so a stopped query
restarts where it left off without losing or repeating rows:

* deduplication keeps every distinct row seen in the state store and
  appends a row to a Parquet file sink the first time it arrives (the file
  sink commits each micro-batch exactly once); no watermark is used,
  because copies may arrive arbitrarily late;
* the running aggregates emit the groups updated by each micro-batch, and
  ``foreachBatch`` writes them into a folder named after the batch id with
  overwrite, so a replayed batch rewrites the same files; the current
  result is the newest row of each group.

``run_to_end`` drives a query with ``availableNow`` so the jobs process
everything available and stop, as a scheduled job would.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.functions.text import is_lowercase, normalize_text
from prepkit.session import new_work_dir, session_setting, table_path
from prepkit.sources.tables import EMPLOYEE_SCHEMA, NUMERIC_MISSING_COLUMNS, nan_to_null

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _large_state(spark: SparkSession):
    """Keeps streaming state in RocksDB (on local disk, checkpointed) inside the block, unless configured otherwise."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    default = current is None or current.endswith("HDFSBackedStateStoreProvider")
    return session_setting(spark, key, ROCKSDB if default else current)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def employee_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The extract as a stream, typed, NaN as NULL.

    A table stored as a folder of part files is streamed file by file; a
    table stored as one file is picked out of its folder by name.
    """
    path = table_path(tables_dir, "employee_records")
    reader = spark.readStream.schema(EMPLOYEE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_dir(spark, path):
        src = reader.parquet(path)
    else:
        src = reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return nan_to_null(src, NUMERIC_MISSING_COLUMNS)


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream writer with ``availableNow`` and wait until it has caught up."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def deduplicate_stream(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Append each distinct row once to ``<work_dir>/sink``; returns the sink table."""
    writer = (stream.dropDuplicates().writeStream.format("parquet")
                    .option("path", f"{work_dir}/sink").outputMode("append"))
    with _large_state(spark):
        run_to_end(writer, f"{work_dir}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{work_dir}/sink")


def _batch_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
             .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_per_group(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest emitted row of every group of an update-mode sink."""
    rows = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn", "batch_id")


def aggregate_stream(spark: SparkSession, grouped: DataFrame, keys: list[str], work_dir: str) -> DataFrame:
    """Run an aggregating stream in update mode into a batch-id keyed sink."""
    writer = grouped.writeStream.outputMode("update").foreachBatch(_batch_sink(f"{work_dir}/sink"))
    with _large_state(spark):
        run_to_end(writer, f"{work_dir}/checkpoint")
    return latest_per_group(spark, f"{work_dir}/sink", keys)


def stream_deduplicate_records(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each distinct record appended once to a sink, however late its copies arrive."""
    work_dir = work_dir or new_work_dir(spark, "stream_deduplicate_records")
    return deduplicate_stream(spark, employee_stream(spark, tables_dir), work_dir)


def utc_day(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def stream_quality_counts_by_day(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows and missing or lower-case values per UTC extraction day, late rows included."""
    work_dir = work_dir or new_work_dir(spark, "stream_quality_counts_by_day")
    s = employee_stream(spark, tables_dir)
    grouped = s.groupBy(utc_day(F.col("extracted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Age").isNull()).alias("missing_age"),
        F.count_if(F.col("Department").isNull()).alias("missing_department"),
        F.count_if(F.col("YearsExperience").isNull()).alias("missing_experience"),
        F.count_if(F.col("MonthlySalary").isNull()).alias("missing_salary"),
        F.count_if(is_lowercase("City")).alias("lowercase_city"))
    return aggregate_stream(spark, grouped, ["day"], work_dir)


def stream_department_summary(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running rows, mean salary and attrition rate per raw department."""
    work_dir = work_dir or new_work_dir(spark, "stream_department_summary")
    s = employee_stream(spark, tables_dir)
    grouped = s.groupBy("Department").agg(
        F.count(F.lit(1)).alias("rows"), F.count("MonthlySalary").alias("salary_rows"),
        F.sum("MonthlySalary").alias("salary_sum"),
        F.count_if(F.col("Attrition") == "Yes").alias("yes_rows"))
    latest = aggregate_stream(spark, grouped, ["Department"], work_dir)
    return latest.select(
        "Department", "rows", "salary_rows",
        F.try_divide(F.col("salary_sum"), F.col("salary_rows").cast("double")).alias("mean_salary"),
        (F.col("yes_rows") / F.col("rows")).alias("attrition_rate"))


def stream_attrition_by_city(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running record count and attrition rate per city, its spellings taken together."""
    work_dir = work_dir or new_work_dir(spark, "stream_attrition_by_city")
    grouped = employee_stream(spark, tables_dir).groupBy(normalize_text("City").alias("City")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("Attrition") == "Yes").alias("yes_rows"))
    return aggregate_stream(spark, grouped, ["City"], work_dir).select(
        "City", "rows", (F.col("yes_rows") / F.col("rows")).alias("attrition_rate"))
