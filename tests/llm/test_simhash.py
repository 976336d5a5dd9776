import random
import re

import pytest
import xxhash

from prepkit.llm import simhash


def _fingerprint(text, size=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values, radius):
    label = list(range(len(values)))
    while True:
        new = [min(label[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= radius) for v in values]
        if new == label:
            return label
        label = new


@pytest.mark.parametrize("task_variants", [simhash.TASK_VARIANTS, 20_000])
def test_links_all_pairs_within_the_radius(spark, monkeypatch, task_variants):
    monkeypatch.setattr(simhash, "TASK_VARIANTS", task_variants)
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for centre in list(values)[:12] + [0] * 60:
        # Up to five flipped bits, so some pairs are just too far apart.
        values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "print long").repartition(3)).collect()
    place = {v: i for i, v in enumerate(signed)}
    assert all(((r["node"] ^ r["parent"]) & (1 << 64) - 1).bit_count() <= 4 for r in links)
    label = list(range(len(values)))
    for _ in values:
        for r in links:
            a, b = place[r["node"]], place[r["parent"]]
            label[a] = label[b] = min(label[a], label[b])
    assert label == _components(values, 4)


def test_documents_match_brute_force(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeÉß", k=3)) for _ in range(200)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 4, 60, 400]))) for _ in range(40)]
    texts += [t.replace(" ", "\t ", 1).upper().lower() for t in texts[:5]]
    texts += [texts[7] + " " + words[0], texts[8][4:], None, "", " \n", "A B", "a b", "long " * 30_000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    out = simhash.simhash_duplicates(spark.createDataFrame(rows, "doc_id int, text string, root string, print int")).collect()
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in out}
    prints = [_fingerprint(t) for t in texts]
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, _components(prints, 4)))}


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.simhash_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "one two three four five"), (3, "one two three four five"), (3, "six"), (None, "seven eight")]
    out = simhash.simhash_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in out) == [(0, 0), (0, 3), (3, 3), (3, 3)]
