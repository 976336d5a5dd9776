"""Near-duplicate documents: SimHash fingerprints joined by meeting in the middle.

Two fingerprints at most r bits apart have a number between them that is within r/2 bits of both.  So every
fingerprint emits all variants of itself within half the radius; those that share a variant are linked, and no
pair is missed.  By the triangle inequality a shared variant proves a link, so the fingerprints of a variant are
linked to one of them instead of in all pairs.

A fingerprint has 2,081 variants within two bits.  They travel packed: only the variants' first bits are enumerated
before the shuffle, and the task that gets those bits enumerates the rest.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.components import connected_components
from prepkit.session import checkpoint_root, table_path

HASH_SEED = 42
#: First bits of a variant, by which variants are dealt to tasks.
HEAD_BITS = 16
#: Variants that meet in one task at a time.
TASK_VARIANTS = 4_000_000
_BITS = 64


def _shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words, repeats included; of all words if there are fewer."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]]
    last = min(size, len(words)) - 1
    cuts = zip(starts[:len(words) - last].tolist(), (ends[last:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(line[a:b], HASH_SEED) for a, b in cuts), np.uint64, len(words) - last)


def fingerprint(hashes: np.ndarray) -> int:
    """64 bits, each 1 if it is set in over half the hashes."""
    ones = np.zeros(_BITS, np.int64)
    for i in range(0, len(hashes), 8192):
        part = hashes[i:i + 8192].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(_shingle_hashes(t.as_py(), size)) for t in batch.column("text")], np.uint64)
        yield pa.record_batch([batch.column("row_id"), pa.array(prints.view(np.int64))], names=["row_id", "print"])


def _flips(width: int, most: int) -> list[np.ndarray]:
    """Masks with exactly 0, 1, ... ``most`` of the lowest ``width`` bits set."""
    return [np.array([sum(1 << b for b in bits) for bits in combinations(range(width), n)], np.uint64)
            for n in range(most + 1)]


def _task_plan(heads: dict[int, int], most: int) -> tuple[np.ndarray, np.ndarray]:
    """The first task and the number of tasks of each possible head.

    ``heads`` counts the fingerprints by their own first bits.  Neighbouring heads share a task while their
    variants fit; a head with more variants gets tasks of its own, each for a share of them.
    """
    own = np.zeros(1 << HEAD_BITS, np.int64)
    own[list(heads)] = list(heads.values())
    rest = np.cumsum([len(m) for m in _flips(_BITS - HEAD_BITS, most)])
    at, load = np.arange(len(own), dtype=np.uint64), np.zeros(len(own), np.int64)
    for used, masks in enumerate(_flips(HEAD_BITS, most)):
        for mask in masks:
            load += own[at ^ mask] * rest[most - used]
    shares = np.maximum(1, -(-load // TASK_VARIANTS))
    first, task, filled = np.zeros(len(own), np.int64), 0, 0
    for head, (weight, parts) in enumerate(zip(load.tolist(), shares.tolist())):
        if filled and (parts > 1 or filled + weight > TASK_VARIANTS):
            task, filled = task + 1, 0
        first[head] = task
        filled += weight
        if parts > 1:
            task, filled = task + parts, 0
    return first, shares


def _emit(batches: Iterator[pa.RecordBatch], most: int, first: np.ndarray, shares: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(task, share, heads, prints): the fingerprints with a variant in a task, packed, with that variant's head."""
    masks = np.concatenate(_flips(HEAD_BITS, most))
    for batch in batches:
        prints = batch.column("print").to_numpy().view(np.uint64)
        for start in range(0, len(prints), 4096):
            some = prints[start:start + 4096]
            heads = ((some >> np.uint64(_BITS - HEAD_BITS))[:, None] ^ masks).ravel()
            tasks = first[heads]
            order = np.argsort(tasks, kind="stable")
            heads, sources, tasks = heads[order], np.repeat(some, len(masks))[order], tasks[order]
            bounds = np.r_[0, np.flatnonzero(tasks[1:] != tasks[:-1]) + 1, len(tasks)]
            out = [(int(tasks[a]) + share, share, heads[a:b].astype(np.uint16).tobytes(), sources[a:b].tobytes())
                   for a, b in zip(bounds[:-1], bounds[1:]) if b > a for share in range(int(shares[heads[a]]))]
            yield pa.RecordBatch.from_pylist([dict(zip(("task", "share", "heads", "prints"), r)) for r in out], pa.schema(
                [("task", pa.int64()), ("share", pa.int32()), ("heads", pa.binary()), ("prints", pa.binary())]))


def _meet(rows: pd.DataFrame, most: int, shares: np.ndarray) -> pd.DataFrame:
    """Links (node, parent) between the fingerprints that share one of a task's variants."""
    heads = np.frombuffer(b"".join(rows["heads"]), np.uint16).astype(np.uint64)
    prints = np.frombuffer(b"".join(rows["prints"]), np.uint64)
    share, parts = np.uint64(rows["share"].iloc[0]), np.uint64(shares[heads[0]])
    width = np.uint64(_BITS - HEAD_BITS)
    left = most - np.bitwise_count((prints >> width) ^ heads).astype(int)
    tail = prints & np.uint64((1 << int(width)) - 1)
    variants, sources = [], []
    masks = _flips(int(width), most)
    for n in range(most + 1):
        at = np.flatnonzero(left == n)
        reach = np.concatenate(masks[:n + 1])
        for i in range(0, len(at), 1024):
            some = at[i:i + 1024]
            made = ((heads[some] << width) | tail[some])[:, None] ^ reach
            source = np.repeat(some, len(reach))
            made = made.ravel()
            if parts > 1:
                mine = ((made * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % parts == share
                made, source = made[mine], source[mine]
            variants.append(made)
            sources.append(source.astype(np.int32))
    variants, sources = np.concatenate(variants), np.concatenate(sources)
    order = np.argsort(variants)
    variants, nodes = variants[order], prints[sources[order]]
    same = np.flatnonzero(variants[1:] == variants[:-1]) + 1
    # Chains through a variant's fingerprints join them all.
    pairs = np.unique(np.stack([nodes[same], nodes[same - 1]]), axis=1)
    near = np.bitwise_count(pairs[0] ^ pairs[1]) <= 2 * most
    return pd.DataFrame(pairs[:, near & (pairs[0] != pairs[1])].view(np.int64).T, columns=["node", "parent"])


def linked_fingerprints(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (node, parent) that join all values of the long column ``print`` at most ``radius`` (even) bits apart.

    Every such pair is joined by a path of links, and every link is one of them.  Values must not repeat.
    """
    most = radius // 2
    # At most 2 ** HEAD_BITS counts, however many fingerprints there are.
    heads = dict(prints.groupBy(F.shiftrightunsigned("print", _BITS - HEAD_BITS).cast("int").alias("head")).count().collect())
    first, shares = _task_plan(heads, most)
    return prints.select("print").mapInArrow(functools.partial(_emit, most=most, first=first, shares=shares),
                                             "task long, share int, heads binary, prints binary") \
        .groupBy("task").applyInPandas(lambda rows: _meet(rows, most, shares), "node long, parent long")


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                       radius: int = 4) -> DataFrame:
    """Groups of texts with like fingerprints, one row per input row.

    Returns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id reachable
    over links; fingerprints that differ in at most ``radius`` (even) bits are linked.  Texts are lower-cased in A-Z and cut
    into words at ASCII white space.  NULL, empty and wordless texts have the fingerprint zero, which links like
    any other.  Repeated ids are kept; a NULL id names a group only if all its ids are NULL.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["row_id"].dataType.simpleString()
    printed = rows.mapInArrow(functools.partial(_fingerprints, size=shingle_words),
                              f"row_id {id_type}, print long").checkpoint()
    # One row per fingerprint from here on, so copies weigh nothing.
    prints = printed.groupBy("print").agg(F.min("row_id").alias("least")).checkpoint()
    roots = connected_components(linked_fingerprints(prints, radius), "node", "parent")
    known = prints.join(roots, F.col("print") == F.col("node"), "left") \
        .select("print", "least", F.coalesce("root", "print").alias("root"))
    named = known.join(known.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("print", "component_id")
    return printed.join(named, "print").select(
        F.col("row_id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` whose fingerprints of four-word shingles differ in at most four bits."""
    return simhash_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
