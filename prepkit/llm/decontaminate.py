"""Benchmark passages in documents, found by winnowing.

Each text keeps the smallest hash of every window of ``SPREAD`` successive
``GRAM``-word grams.  Two texts that share ``GRAM + SPREAD - 1`` words in a row share
such a window and so its smallest hash: joining the kept hashes misses no shared
span of that length.  Around each joined gram the words themselves are then
compared, so a hit is exact.

Everything is a DataFrame expression; grams are hashed by doubling (2, 4, then 8
words) because that reads each array once per step.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.session import checkpoint_root, table_path

GRAM, SPREAD = 8, 3
#: Words in a row that count as a shared passage: the shortest span winnowing guarantees.
PASSAGE_WORDS = GRAM + SPREAD - 1
#: Texts are searched in blocks of this many words, so that time grows in proportion to their length.
BLOCK_WORDS = 4096
#: Benchmark passages with their items' ids are sent to every task up to this size; beyond it they are shuffled.
BROADCAST_BYTES = 128 << 20
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NOT_LETTER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, a-z and non-ASCII characters, A-Z lower-cased; none for NULL."""
    text = F.coalesce(text, F.lit(""))
    # lower() would change other letters too, but is much faster where there are none.
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, _NOT_WORD), "")


def count_words(text: Column) -> Column:
    """Number of ``words_of``, for which case doesn't matter."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), _NOT_LETTER), "")).cast("long")


def _blocks(df: DataFrame, *keys: str) -> DataFrame:
    """(keys, offset, words): the texts' words from ``offset`` on, in blocks that share PASSAGE_WORDS - 1 words.

    Each window of up to PASSAGE_WORDS words lies in a block, and only a text with fewer words has a shorter block.
    """
    offsets = F.sequence(F.lit(0), F.greatest(F.size("words") - PASSAGE_WORDS, F.lit(0)), F.lit(BLOCK_WORDS))
    return df.select(*keys, F.inline(F.transform(offsets, lambda at: F.struct(
        at.alias("offset"), F.slice("words", at + 1, BLOCK_WORDS + PASSAGE_WORDS - 1).alias("words")))))


def _joined(grams: str, step: int) -> Column:
    """Hashes of runs twice as long, from the hashes of runs of ``step`` words."""
    return F.transform(grams, lambda h, i: F.xxhash64(h, F.get(F.col(grams), i + step)))


def _with_grams(df: DataFrame) -> DataFrame:
    """Adds ``gram``: per position the hash of the GRAM words that start there."""
    df = df.withColumn("gram", F.transform("words", lambda w: F.xxhash64(w)))
    step = 1
    while step < GRAM:
        df = df.withColumn("gram", _joined("gram", step))
        step *= 2
    return df


def _fingerprints() -> Column:
    """Winnowing: the smallest gram of each window of SPREAD grams, where it changes.

    A hash that stays the smallest for longer (repeated words) comes again every SPREAD windows, so
    each window has a fingerprint at most SPREAD - 1 positions before it.
    """
    kept = F.col("kept")
    marked = F.transform(kept, lambda h, i: F.when(
        (i % SPREAD == 0) | (F.get(kept, i - 1) != h),
        F.struct(i.alias("start"), F.lit(PASSAGE_WORDS).alias("n_words"), h.alias("anchor"))))
    return F.filter(marked, lambda m: m.isNotNull())


def _short_grams(n: int) -> Column:
    """Every run of n words, for benchmark items that have no more."""
    return F.transform("words", lambda first, i: F.struct(
        i.alias("start"), F.lit(n).alias("n_words"),
        F.xxhash64(F.lit(n), F.concat_ws(" ", first, *[F.get(F.col("words"), i + j) for j in range(1, n)])).alias("anchor")))


def _passages(items: DataFrame) -> DataFrame:
    """(passage, n_words, item_ids, anchors): each distinct window of the benchmark's items.

    A window is PASSAGE_WORDS words, or all words of a shorter item.  ``anchors`` are the hashes by
    which a document can find it.
    """
    start = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - PASSAGE_WORDS, F.lit(0))))
    return _with_grams(_blocks(items.where(F.size("words") > 0), "item_id")).select(
        "item_id", start.alias("start"), F.least(F.size("words"), F.lit(PASSAGE_WORDS)).alias("n_words"), "words", "gram") \
        .select("item_id", "n_words", F.concat_ws(" ", F.slice("words", F.col("start") + 1, F.col("n_words"))).alias("passage"),
                F.when(F.col("n_words") == PASSAGE_WORDS, F.slice("gram", F.col("start") + 1, SPREAD)).alias("grams")) \
        .groupBy("passage", "n_words").agg(F.collect_set("item_id").alias("item_ids"), F.first("grams").alias("grams")) \
        .withColumn("anchor", F.when(F.col("grams").isNull(), F.xxhash64("n_words", "passage"))
                    .otherwise(F.array_min("grams")))


def _text_of(words: str, start: Column, length: Column | int) -> Column:
    """The words from a position on, as one string; empty if they run over the end."""
    length = F.lit(length)
    return F.when(start + length <= F.size(words), F.concat_ws(" ", F.slice(words, start + 1, length))).otherwise("")


def benchmark_hits(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text") -> DataFrame:
    """Which parts of which texts are benchmark passages.

    Returns one row per distinct text with a hit: ``text_key`` (MD5 of the text), ``spans`` (sorted,
    disjoint word ranges ``start`` to ``end``, end excluded), ``n_hit`` (words inside them) and ``item_ids``
    (distinct ids, as sorted strings, of the items with a window in the text).  A window is PASSAGE_WORDS
    successive words of an item, or a shorter item as a whole.  NULL, empty and wordless texts and items have
    none.  Items with a NULL id mark words but are not listed.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    passages = _passages(items.select(F.col(item_id_col).cast("string").alias("item_id"),
                                      words_of(F.col(item_text_col)).alias("words"))).checkpoint()
    # 64 bytes for what a row holds besides its texts.
    size = F.octet_length("passage") + F.octet_length(F.concat_ws(",", "item_ids")) + 64
    facts = passages.agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes"), F.collect_set(
        F.when(F.col("n_words") < PASSAGE_WORDS, F.col("n_words"))).alias("short")).first()
    small = facts["bytes"] <= BROADCAST_BYTES

    blocks = _blocks(docs.select(F.md5(F.col(text_col).cast("binary")).alias("text_key"),
                                 words_of(F.col(text_col)).alias("words")), "text_key")
    texts = _with_grams(blocks).withColumn("kept", F.transform("gram", lambda h, i: F.least(
        h, *[F.get(F.col("gram"), i + j) for j in range(1, SPREAD)])))
    anchors = F.concat(_fingerprints(), *[_short_grams(n) for n in sorted(facts["short"])])
    # Words travel with the fingerprints only where these aren't shuffled; else those of blocks with a match follow.
    block = ["text_key", "offset"]
    carried = [*block, "words"] if small else block
    starts = texts.select(*carried, F.explode(anchors).alias("at")).select(*carried, "at.*")
    wanted = passages.select("anchor", "n_words").distinct()
    # The windows around a joined fingerprint, to be compared word by word.
    last = F.when(F.col("n_words") == PASSAGE_WORDS, F.col("start") + SPREAD - 1).otherwise(F.col("start"))
    matches = starts.join(F.broadcast(wanted) if small else wanted, ["anchor", "n_words"])
    if not small:
        matches = matches.select(*block, "start", "n_words").distinct().join(blocks.dropDuplicates(block), block)
    seeds = matches.select(*block, "words", "n_words", F.explode(F.sequence("start", last)).alias("start")) \
        .select("text_key", (F.col("offset") + F.col("start")).alias("start"), "n_words", _text_of("words", F.col("start"), F.col("n_words")).alias("passage")) \
        .distinct()
    known = passages.select("passage", "n_words", "item_ids")
    found = seeds.join(F.broadcast(known) if small else known, ["passage", "n_words"])

    def extend(spans: Column, at: Column) -> Column:
        last = F.element_at(spans, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], at["end"]).alias("end"))
        return F.when((F.size(spans) > 0) & (F.get(spans, F.size(spans) - 1)["end"] >= at["start"]),
                      F.concat(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), F.array(joined))) \
            .otherwise(F.concat(spans, F.array(at)))

    hits = found.groupBy("text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("n_words")).alias("end")))).alias("windows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    return hits.select("text_key", F.aggregate("windows", nothing, extend).alias("spans"), "item_ids") \
        .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))


def remove_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage; columns stay as they are."""
    hits = benchmark_hits(docs, items, text_col).select(F.col("text_key").alias("_hit_key"))
    key = F.md5(docs[text_col].cast("binary"))
    return docs.join(hits, key == F.col("_hit_key"), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: how many of its words lie in passages of ``benchmark``, and from which items."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    hits = benchmark_hits(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    counted = docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("text_key"),
                          count_words(F.col("text")).alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(hits, "text_key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", "item_ids"), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
