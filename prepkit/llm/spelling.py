"""Spelling variants: words one edit apart, each led to the common form it probably stands for.

Pairs come from composing finite-state machines: an acceptor of the vocabulary, a transducer that makes one edit,
and the acceptor again.  One edit leaves the first or the last half of a word as it is.  So the vocabulary is split
by half words, read forwards and backwards, and each half is an initial state of its own small composition: pairs
are enumerated there, in tasks that hold a bounded part of the vocabulary.
"""

from __future__ import annotations

import functools
import math
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.session import checkpoint_root

#: Entries of the split vocabulary that one task composes at a time.
TASK_ENTRIES = 50_000
#: Different words that a task counts before it hands the counts on.
HELD_WORDS = 400_000
#: Lower-cases A-Z, keeps other letters up to U+00FF and U+00D7, U+00F7 between them, and makes all else a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def _word_counts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """(word, n) of words of at least ``least`` letters; a word may come more than once."""
    held: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        long = {w.decode("latin-1"): n for w, n in held.items() if len(w) >= least}
        held.clear()
        return pa.record_batch([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())],
                               names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            if text.is_valid:
                held.update(text.as_py().encode("latin-1", "replace").translate(_LETTERS).split())
                if len(held) > HELD_WORDS:
                    yield counted()
    yield counted()


class Acceptor:
    """Minimal deterministic acceptor of several word lists, each with an initial state of its own."""

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._states: dict[tuple, int] = {}
        self._shared: dict[tuple[int, int], list[str]] = {}

    def add(self, words: list[str]) -> int:
        """Initial state that accepts exactly ``words``, which are sorted and different."""
        def state(low: int, high: int, depth: int) -> int:
            final = low < high and len(words[low]) == depth
            arcs = [(letter, len(list(run))) for letter, run in
                    groupby(words[i][depth] for i in range(low + final, high))]
            at, out = low + final, {}
            for letter, size in arcs:
                out[letter] = state(at, at + size, depth + 1)
                at += size
            key = (final, *out.items())
            if key not in self._states:
                self._states[key] = len(self.arcs)
                self.arcs.append(out)
                self.final.append(final)
            return self._states[key]
        return state(0, len(words), 0)

    def shared(self, p: int, q: int) -> list[str]:
        """Everything accepted from both states."""
        key = (p, q) if p <= q else (q, p)
        if key not in self._shared:
            found = [""] if self.final[p] and self.final[q] else []
            for letter, after in self.arcs[p].items():
                if letter in self.arcs[q]:
                    found += [letter + rest for rest in self.shared(after, self.arcs[q][letter])]
            self._shared[key] = found
        return self._shared[key]

    def replaced(self, start: int) -> Iterator[tuple[str, str]]:
        """Each pair of words from ``start`` that differ in one letter, once."""
        waiting = [(start, "")]
        while waiting:
            p, before = waiting.pop()
            for (a, after_a), (b, after_b) in combinations(self.arcs[p].items(), 2):
                for rest in self.shared(after_a, after_b):
                    yield before + a + rest, before + b + rest
            waiting += [(after, before + a) for a, after in self.arcs[p].items()]

    def inserted(self, short: int, long: int) -> Iterator[tuple[str, str]]:
        """Each pair of a word from ``short`` and one from ``long`` that has one letter more, once."""
        waiting = [(short, long, "")]
        while waiting:
            p, q, before = waiting.pop()
            for letter, after in self.arcs[q].items():
                # Of a run of equal letters, the last counts as the inserted one.
                for rest in self.shared(p, after):
                    if not rest.startswith(letter):
                        yield before + rest, before + letter + rest
                if letter in self.arcs[p]:
                    waiting.append((self.arcs[p][letter], after, before + letter))


def _compose(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, n_near, best): for each word the near words found here, and the commonest of them."""
    count = dict(zip(rows["word"], rows["n"].tolist()))
    near: Counter[str] = Counter()
    best: dict[str, tuple[int, str]] = {}
    acceptor = Acceptor()
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * int(rows["length"].max()) + 1000))
    turned = rows["backwards"].tolist()
    entries = sorted((length, back, word[::-1][:length // 2] if back else word[:length // 2], word[::-1] if back else word)
                     for length, back, word in zip(rows["length"].tolist(), turned, rows["word"]))
    for (length, back, half), group in groupby(entries, key=lambda e: e[:3]):
        words = [e[3][len(half):] for e in group]
        short = acceptor.add([w for w in words if len(w) == length - len(half)])
        long = acceptor.add([w for w in words if len(w) > length - len(half)])
        for pairs in (acceptor.replaced(short), acceptor.inserted(short, long)):
            for pair in pairs:
                a, b = (half + w for w in pair)
                if back:
                    a, b = a[::-1], b[::-1]
                    if a[:length // 2] == b[:length // 2]:
                        continue  # Found by its first half.
                for word, other in ((a, b), (b, a)):
                    near[word] += 1
                    best[word] = min(best.get(word, (0, "")), (-count[other], other))
    return pd.DataFrame([(w, n, -best[w][0], best[w][1]) for w, n in near.items()],
                        columns=["word", "n_near", "form_n", "form"])


def _roots(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """(word, root) for each word with a form, root being the last of its chain of forms.

    Each form is at least ``ratio`` times as common as its word, so chains are short; every step doubles the
    part of a chain that is followed.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(math.ceil(math.log2(1 + math.log(max(most, 1), ratio)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return roots


def spelling_variants(texts: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """Each word of the texts with the commoner word that it is probably a variant of.

    Words are runs of the letters A-Z (lower-cased), a-z and U+00C0 to U+00FF, of at least ``least_letters`` (2 or more)
    and found at least ``least_count`` times.  Two are near if one inserted, deleted or replaced letter makes
    one the other.  Returns ``word``; ``form``, its commonest near word (the first in code-point order of equally
    common ones) if that is at least ``ratio`` (2 or more) times as common, else NULL; ``root``, the end of the chain of forms, or
    the word itself; ``n``; ``n_near``, how many near words it has; and ``form_n``, the form's count or NULL.
    NULL and empty texts have no words; repeated rows count each time; other columns are ignored.
    """
    checkpoint_root(texts.sparkSession)
    words = texts.select(F.col(text_col).alias("text")) \
        .mapInArrow(functools.partial(_word_counts, least=least_letters), "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count).checkpoint()
    # A pair is found under the length of its shorter word, so each word is entered under its own length and one less.
    lengths = F.filter(F.array(F.char_length("word"), F.char_length("word") - 1), lambda x: x >= least_letters)
    entries = words.select("word", "n", F.explode(lengths).alias("length")) \
        .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    half = F.when(F.col("backwards"), F.expr("right(word, length div 2)")).otherwise(F.expr("left(word, length div 2)"))
    total = words.agg(F.count("*").alias("words"), F.max("n").alias("most")).first()
    parts = 4 * total["words"] // TASK_ENTRIES + 1
    near = entries.withColumn("part", F.pmod(F.xxhash64("length", "backwards", half), F.lit(parts))) \
        .groupBy("part").applyInPandas(_compose, "word string, n_near long, form_n long, form string") \
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(found.where("form is not null"), total["most"] or 0, ratio)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
