"""Web archives: WARC files written and read in parallel, and a global capture index.

Archives are written with Spark's own text writer: a record ends in two line
breaks, which is the writer's separator.  Any shared store that Spark reaches will
do, and a lost task leaves no half-written archive.  Each archive is read whole by
one task; records are found by their declared lengths.

The index is an external merge: every archive gives a run of captures sorted by URL
key and time, key ranges are dealt out to tasks, and each task merges its pieces of
the runs with a loser tree.  Partitions come out in order, too, so the whole is a
globally ordered capture history.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.session import new_work_dir, table_path

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records per archive, so that one fits in a task's memory.
ARCHIVE_RECORDS = 5000
_BREAK = "\r\n"
_INDEX = "url_key string, captured_at string, capture_id long, url string, record_type string, " \
         "payload_digest string, payload_bytes long, refers_to long, archive string"


def url_key(url: Column) -> Column:
    """Sort-friendly form of a URL: host parts from the right, then path and query, all lower-case."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\.)?", "")
    rest = F.regexp_replace(rest, "#.*$", "")
    host = F.regexp_extract(rest, r"^[^/?]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substr(rest, F.length(host) + 1))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, captured_at: Column, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> None:
    """Writes one record per row to gzipped WARC files in ``folder``.

    Of records with equal payloads those with the largest id are responses and the others revisits of it; a
    payload whose ids are all NULL is always a response.  NULL payloads are empty, and NULL URLs too.
    ``captured_at`` gives the capture time as text (ISO 8601, UTC).
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"),
                        F.regexp_replace(F.coalesce(url_col, F.lit("")), r"\s", "%20").alias("url"),
                        captured_at.alias("at"), F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    latest = rows.groupBy("sha1").agg(F.max("id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisit = F.coalesce(F.col("latest") > F.col("id"), F.col("latest").isNotNull() & F.col("id").isNull())
    block = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    digest = F.concat(F.lit("sha1:"), F.translate(_base32(F.col("sha1")), "=", ""))
    number = F.coalesce(F.col("id").cast("string"), F.lit(""))
    lines = [F.lit(VERSION), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: <urn:page:"), number, F.lit(">")),
             F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Date: "), "at"),
             F.concat(F.lit("WARC-Payload-Digest: "), digest),
             F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}{_BREAK}WARC-Refers-To: <urn:page:"), "latest", F.lit(">"))),
             F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    record = F.concat(F.concat_ws(_BREAK, *lines).cast("binary"), F.lit((2 * _BREAK).encode()), block)
    rows.join(latest, "sha1", "left").select(record.cast("string").alias("value")).write \
        .option("lineSep", 2 * _BREAK).option("compression", "gzip") \
        .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder)


def _base32(sha1_hex: Column) -> Column:
    """Base32 of 20 bytes given in hexadecimal: four groups of 40 bits, each 8 digits to base 32."""
    groups = [F.lpad(F.conv(F.substring(sha1_hex, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a gzipped archive."""
    with gzip.open(io.BytesIO(archive)) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
                name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
                headers[name.strip().lower()] = value.strip()
            yield headers, stream.read(int(headers["content-length"]))


def _number(record_id: str | None) -> int | None:
    text = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(text) if text else None


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows = []
            for headers, block in read_records(content.as_py()):
                first = headers["warc-type"] == "response"
                rows.append((_number(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-date"], headers["warc-type"],
                             _digest(block) if first else headers["warc-payload-digest"].removeprefix("sha1:"),
                             len(block) if first else None, _number(headers.get("warc-refers-to")), path))
            columns = list(zip(*rows)) or [()] * 8
            kinds = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64(), pa.string()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  names=["capture_id", "url", "captured_at", "record_type", "payload_digest", "payload_bytes", "refers_to", "archive"])


def merge_runs(runs: list[list], key: Callable) -> Iterator:
    """Merges sorted lists with a loser tree: each inner node keeps the run that lost there, so the next
    smallest item costs one comparison per level."""
    k = len(runs)
    at = [0] * k

    def rank(run: int) -> tuple:
        return (0, key(runs[run][at[run]]), run) if at[run] < len(runs[run]) else (1, (), run)

    heads = [rank(i) for i in range(k)]
    losers = [-1] * k
    for run in range(k):
        winner, node = run, (run + k) // 2
        while node > 0 and losers[node] >= 0:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2
        losers[node] = winner
    while k and heads[losers[0]][0] == 0:
        winner = losers[0]
        yield runs[winner][at[winner]]
        at[winner] += 1
        heads[winner] = rank(winner)
        node = (winner + k) // 2
        while node > 0:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2
        losers[0] = winner


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges a key range's pieces of the archives' runs; rows come sorted within each archive."""
    runs: dict[str, list] = {}
    schema = None
    for batch in batches:
        schema = batch.schema
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            runs.setdefault(row[-1], []).append(row)
    merged = list(merge_runs(list(runs.values()), lambda r: (r[0], r[1], r[2] is not None, r[2] or 0)))
    for i in range(0, len(merged), 10_000):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*merged[i:i + 10_000]), schema)], schema=schema)


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """Index of all archives in ``folder``, ordered by URL key, capture time and id across its partitions.

    One row per record: ``url_key, captured_at, capture_id, url, record_type, payload_digest, payload_bytes,
    refers_to, archive``.  Length and digest of responses are those of the bytes read; a revisit has the length
    of the response it refers to.
    """
    records = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content") \
        .mapInArrow(_read_archives, "capture_id long, url string, captured_at string, record_type string, "
                                    "payload_digest string, payload_bytes long, refers_to long, archive string")
    responses = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("full"))
    whole = records.join(responses, "payload_digest").select(
        url_key(F.col("url")).alias("url_key"), "captured_at", "capture_id", "url", "record_type", "payload_digest",
        F.coalesce("payload_bytes", "full").alias("payload_bytes"), "refers_to", "archive")
    return whole.repartitionByRange("url_key", "captured_at", "capture_id") \
        .sortWithinPartitions("archive", "url_key", "captured_at", "capture_id").mapInArrow(_merge_partition, _INDEX)


def archived_pages(spark: SparkSession, tables_dir: str, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives all ``pages`` below the shared checkpoint folder and returns what their capture index says.

    ``pages`` has no capture times; all get the one given.
    """
    folder = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder, F.lit(captured_at))
    return capture_history(spark, folder).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured_at")
