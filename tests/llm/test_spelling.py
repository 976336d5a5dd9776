import random

import pytest

from prepkit.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _brute_force(count, ratio=5):
    near = {w: [v for v in count if _near(w, v)] for w in count}
    form = {w: min(near[w], key=lambda v: (-count[v], v), default=None) for w in count}
    form = {w: f if f and count[f] >= ratio * count[w] else None for w, f in form.items()}
    rows = set()
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, count[w], len(near[w]), count.get(form[w])))
    return rows


@pytest.mark.parametrize("task_entries", [spelling.TASK_ENTRIES, 40])
def test_matches_brute_force(spark, monkeypatch, task_entries):
    monkeypatch.setattr(spelling, "TASK_ENTRIES", task_entries)
    rng = random.Random(6)
    count = {}
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(6, 9)))
        for size in (1, 6, 40):
            count.setdefault(word, 5 * size + rng.randrange(3))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", "ba", "ÿ"]) + word[at + 1:]
            if len(word) < 6:
                break
    count |= {"aaaaaa": 5, "aaaaaaa": 30, "aaaaaaaa": 151}
    pieces = [w for w, n in count.items() for _ in range(n)]
    rng.shuffle(pieces)
    texts = [", ".join(pieces[i:i + 50]) for i in range(0, len(pieces), 50)]
    # Too short, too rare, and letters that end a word.
    texts += ["short " * 9, "seldom " * 4, "漢aaaaab漢"]
    rows = [(t, "x", 1, "y") for t in texts] + [(None,) * 4, ("", None, None, None)]
    df = spark.createDataFrame(rows, "text string, word string, n int, form string").repartition(4)
    assert {tuple(r) for r in spelling.spelling_variants(df).collect()} == _brute_force(count)


def test_capitals_and_very_long_words(spark):
    long = "ab" * 3000
    rows = [(f"LETTERS Étagère étagère {long} {long}b",)] * 5
    out = {r["word"]: r["n_near"] for r in spelling.spelling_variants(spark.createDataFrame(rows, "text string")).collect()}
    assert out == {"letters": 0, "Étagère": 1, "étagère": 1, long: 1, long + "b": 1}


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
