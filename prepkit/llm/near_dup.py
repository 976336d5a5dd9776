"""Near-duplicate documents: a multi-index Hamming join over MinHash signatures.

Every distinct shingle set gets a signature of ``POSITIONS`` MinHash values cut
to 16 bits.  Two sets of Jaccard similarity s differ in about (1 - s) of the
positions, so similar sets are those within a Hamming distance d of each other.
Signatures are cut into ``d // 2 + 1`` chunks; by the pigeonhole principle two
signatures within distance d differ in at most one position of some chunk.  For
each chunk and each position the chunk without that position is a key: all pairs
within distance d share a key, whatever else is in the table.

Keys only say who may be similar.  Sets that are connected by shared keys form a
family; each family's whole texts are brought together once, in cells of bounded
size, and links are confirmed there on the full shingle sets.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.components import connected_components
from prepkit.session import checkpoint_root, table_path

POSITIONS = 64
#: Largest accepted chance that a pair exactly at the threshold exceeds the signature distance.
MISS_CHANCE = 1e-4
#: Documents of one family that meet in a task are those of two cells of this size.
CELL_ROWS = 256
#: Signatures whose keys, ``POSITIONS`` for each, are made and sorted together.
KEYED_ROWS = 2000
_FAR = np.uint64(0x9E3779B97F4A7C15)


def signature_distance(similarity: float, positions: int = POSITIONS,
                       miss: float = MISS_CHANCE) -> int:
    """Smallest d such that a pair of this similarity differs in more than d positions
    with a chance of at most ``miss`` (binomial tail)."""
    p, tail, d = 1 - similarity, 1.0, -1
    while tail > miss and d < positions - 1:
        d += 1
        tail -= math.comb(positions, d) * p ** d * (1 - p) ** (positions - d)
    return d


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class _WordHashes(dict):
    """64-bit hash per word, remembered for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased (other letters stay as they are)."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def _hashed_shingles(words: list[bytes], size: int, hashes: _WordHashes) -> np.ndarray:
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for j in range(min(size, len(words))):
        out = _mix(out + h[j:j + n] + _FAR)
    return np.unique(out)


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Set size, set number and signature of each text; NULL number and signature without words."""
    hashes = _WordHashes()
    seeds = _mix(np.arange(1, POSITIONS + 1, dtype=np.uint64) * _FAR)[:, None]
    for batch in batches:
        counts, nodes, signatures = [], [], []
        for text in batch.column("text"):
            words = words_of(text.as_py())
            if not words:
                counts.append(0)
                nodes.append(None)
                signatures.append(None)
                continue
            shingles = _hashed_shingles(words, size, hashes)
            # A slice at a time, so a very long text needs little memory.
            low = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
            for i in range(0, len(shingles), 4096):
                low = np.minimum(low, _mix(shingles[None, i:i + 4096] ^ seeds).min(axis=1))
            counts.append(len(shingles))
            nodes.append(int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(),
                                        "little", signed=True))
            signatures.append((low & np.uint64(0xFFFF)).astype("<u2").tobytes())
        yield pa.record_batch([batch.column("row_id"), batch.column("text_key"), pa.array(counts, pa.int64()),
                               pa.array(nodes, pa.int64()), pa.array(signatures, pa.binary())],
                              names=["row_id", "text_key", "n_shingles", "node", "signature"])


def _chunk_keys(batches: Iterator[pa.RecordBatch], chunks: int) -> Iterator[pa.RecordBatch]:
    """(slot, node, parent): one row per node and key, slot being the key.

    Nodes of a slice that share a key are linked here to the first of them
    (parent set), which alone goes on under the key: a key that a large part of
    the table shares leaves each slice as one row.
    """
    bounds = np.linspace(0, POSITIONS, chunks + 1).astype(int)
    for batch in (b.slice(at, KEYED_ROWS) for b in batches for at in range(0, b.num_rows, KEYED_ROWS)):
        nodes = batch.column("node").to_numpy()
        grid = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2") \
            .reshape(-1, POSITIONS).astype(np.uint64)
        keys = []
        for start, end in zip(bounds[:-1], bounds[1:]):
            for left_out in range(start, end):
                key = np.full(len(nodes), _mix(np.array([left_out + 1], np.uint64))[0])
                for position in range(start, end):
                    if position != left_out:
                        key = _mix(key + grid[:, position] + _FAR)
                keys.append(key)
        keys = np.concatenate(keys).view(np.int64)
        members = np.tile(nodes, POSITIONS)
        order = np.lexsort((members, keys))
        keys, members = keys[order], members[order]
        fresh = np.r_[True, keys[1:] != keys[:-1]]
        head = members[np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))]
        joined = ~fresh & (head != members)
        links = np.unique(np.stack([members[joined], head[joined]]), axis=1) if joined.any() \
            else np.empty((2, 0), np.int64)
        yield pa.record_batch([
            pa.array(np.concatenate([keys[fresh], links[0]])),
            pa.array(np.concatenate([members[fresh], links[0]])),
            pa.concat_arrays([pa.nulls(int(fresh.sum()), pa.int64()), pa.array(links[1])]),
        ], names=["slot", "node", "parent"])


def _link_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (node, parent) between each key's nodes and the key's first node.

    Rows come sorted by slot, so only the last key's head is carried along.
    """
    last = (None, None)
    for batch in batches:
        parent = batch.column("parent")
        done = batch.filter(parent.is_valid())
        rest = batch.filter(parent.is_null())
        edges = [np.stack([done.column("node").to_numpy(), done.column("parent").to_numpy()])]
        if rest.num_rows:
            slot, node = rest.column("slot").to_numpy(), rest.column("node").to_numpy()
            fresh = np.r_[slot[0] != last[0], slot[1:] != slot[:-1]]
            at = np.maximum.accumulate(np.where(fresh, np.arange(len(slot)), -1))
            head = np.where(at >= 0, node[np.maximum(at, 0)], last[1] if last[1] is not None else 0)
            last = (slot[-1], head[-1])
            linked = head != node
            edges.append(np.stack([node[linked], head[linked]]))
        node, parent = np.unique(np.concatenate(edges, axis=1), axis=1)
        yield pa.record_batch([pa.array(node), pa.array(parent)], names=["node", "parent"])


def _shingle_numbers(texts: Iterable[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle): the members of each text's set; equal shingles have equal numbers.

    Numbers take a fraction of the memory that the shingles' own texts would.
    """
    known: dict[bytes, int] = {}
    words, starts, end = [], [], 0
    for text in texts:
        found = [known.setdefault(word, len(known) + 1) for word in words_of(text)]
        starts.append(np.arange(end, end + max(1, len(found) - size + 1)))
        # Zeros stand for the words that a text shorter than a shingle lacks.
        words.append(np.array(found + [0] * size, np.int64))
        end += len(found) + size
    words, at = np.concatenate(words), np.concatenate(starts)
    shingle = words[at]
    for i in range(1, size):
        shingle = np.unique(shingle * (len(known) + 1) + words[at + i], return_inverse=True)[1]
    width = int(shingle.max()) + 1
    members = np.unique(np.repeat(np.arange(len(starts)), [len(s) for s in starts]) * width + shingle)
    return members // width, members % width


def _intersections(text: np.ndarray, shingle: np.ndarray, texts: int) -> np.ndarray:
    """Exact intersection sizes of all pairs, by products of 0/1 matrices.

    Only shingles in two or more sets count; columns are taken in slices.
    """
    shared = np.bincount(shingle) > 1
    text, column = text[shared[shingle]], (np.cumsum(shared) - 1)[shingle[shared[shingle]]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    total = np.zeros((texts, texts), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        first, last = np.searchsorted(column, (low, low + 4096))
        flags = np.zeros((texts, min(4096, int(shared.sum()) - low)), np.float32)
        flags[text[first:last], column[first:last] - low] = 1
        total += flags @ flags.T
    return total


def _confirm_links(cell: pd.DataFrame, size: int, percent: int) -> pd.DataFrame:
    """Links that hold on the full sets, thinned to a spanning forest of the cell."""
    cell = cell.drop_duplicates("node")
    text, shingle = _shingle_numbers(cell["text"], size)
    lengths = np.bincount(text, minlength=len(cell)).astype(np.float64)
    both = _intersections(text, shingle, len(cell)).astype(np.float64)
    linked = 100 * both >= percent * (lengths[:, None] + lengths[None, :] - both)
    nodes, out, left = cell["node"].to_numpy(), [], np.ones(len(cell), bool)
    while left.any():
        queue = [int(np.argmax(left))]
        left[queue[0]] = False
        while queue:
            i = queue.pop()
            found = np.flatnonzero(linked[i] & left)
            left[found] = False
            queue.extend(found.tolist())
            out.extend((nodes[i], nodes[j]) for j in found)
    return pd.DataFrame(out, columns=["node", "parent"], dtype="int64")


def _classes(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, min_percent: int) -> DataFrame:
    """(row_id, text_key, n_shingles, root) per input row; root, NULL without words, names its component."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("text"),
                       F.md5(F.col(text_col).cast("binary")).alias("text_key"))
    id_type = rows.schema["row_id"].dataType.simpleString()
    sketched = rows.mapInArrow(
        functools.partial(_sketches, size=shingle_words),
        f"row_id {id_type}, text_key string, n_shingles long, node long, signature binary").checkpoint()

    sets = sketched.where("node is not null").groupBy("node") \
        .agg(F.first("signature").alias("signature"), F.min(F.struct("text_key", "row_id")).alias("at"))
    chunks = signature_distance(min_percent / 100) // 2 + 1
    candidates = sets.select("node", "signature") \
        .mapInArrow(functools.partial(_chunk_keys, chunks=chunks), "slot long, node long, parent long") \
        .repartition("slot").sortWithinPartitions("slot") \
        .mapInArrow(_link_runs, "node long, parent long")
    families = connected_components(candidates, "node", "parent")

    # Families are cut into cells; a text goes to every pair of cells that its own belongs to.
    sizes = families.groupBy("root").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("cells"))
    cell = F.pmod(F.xxhash64("node"), F.col("cells")).cast("int")
    members = families.join(sizes, "root").join(sets.select("node", "at"), "node") \
        .select("node", "root", "at.text_key", "at.row_id", cell.alias("cell"), "cells")
    other = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    texts = rows.alias("r").join(
        members.alias("m"), (F.col("r.text_key") == F.col("m.text_key"))
        & F.col("r.row_id").eqNullSafe(F.col("m.row_id"))) \
        .select("m.node", "m.root", "m.cell", "r.text", other.alias("other"))
    links = texts.groupBy("root", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high")) \
        .applyInPandas(lambda group: _confirm_links(group, shingle_words, min_percent),
                       "node long, parent long")
    joined = connected_components(links, "node", "parent")

    return sketched.select("row_id", "text_key", "n_shingles", "node").join(joined, "node", "left") \
        .withColumn("root", F.coalesce("root", "node")).drop("node")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Classes of near-duplicate texts, one row per input row.

    Returns ``id_col``, ``n_shingles`` (size of the set of word shingles),
    ``component_id`` (smallest id reachable over links, a link joining two texts whose sets
    have ``100 * intersection >= min_percent * union``) and ``kept`` (the id is its component's).
    A text of fewer words than a shingle is one shingle.  NULL and wordless texts have no
    shingles, link with nothing and are kept; a row with a NULL id is kept only if it links with
    nothing.  Equal texts always share a component; rows that repeat an id are linked by their texts
    alone.  Other columns are ignored.  Sets are told apart by a 64-bit hash.
    """
    rows = _classes(docs, id_col, text_col, shingle_words, min_percent)
    smallest = rows.where("root is not null").groupBy("root").agg(F.min("row_id").alias("component_id"))
    return rows.join(smallest, "root", "left").select(
        F.col("row_id").alias(id_col), "n_shingles",
        F.when(F.col("root").isNull(), F.col("row_id")).otherwise(F.col("component_id")).alias("component_id")) \
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, that with the smallest id; columns stay as they are.

    Rows without words are all kept.
    """
    rows = _classes(docs, id_col, text_col, shingle_words, min_percent).where("root is not null")
    first = F.min(F.struct(F.col("row_id").isNull().alias("unnamed"), "row_id", "text_key")).alias("first")
    chosen = rows.groupBy("root").agg(first).select(F.col("first.row_id").alias("_id"), F.col("first.text_key").alias("_key"))
    wordless = F.trim(F.translate(F.coalesce(text_col, F.lit("")), "\t\n\x0b\x0c\r", " " * 5)) == ""
    keyed = docs.withColumn("_text_key", F.md5(F.col(text_col).cast("binary")))
    kept = keyed.join(chosen, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))) \
        .dropDuplicates([id_col, "_text_key"])
    return kept.select(docs.columns).unionByName(docs.where(wordless))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of ``documents`` on three-word shingles at a similarity of 0.85."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return near_duplicates(docs, shingle_words=3, min_percent=85)
