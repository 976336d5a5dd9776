import random

from prepkit.llm import near_dup
from prepkit.llm.components import connected_components
from prepkit.llm.near_dup import keep_one_of_each, near_duplicates, signature_distance


def brute_force(rows, size, percent):
    """Component and set size per row, from all pairs."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    low = {}
    for i, (doc_id, _) in enumerate(rows):
        low[find(i)] = min(doc_id, low.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), low[find(i)], doc_id == low[find(i)]) for i, (doc_id, _) in enumerate(rows))


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "One"), (904, "one"), (905, "one two"), (906, "É a b"), (907, "é a b")]
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([5, 40, 300]))]
        for copy in range(12):
            text = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 12)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((family * 12 + copy, " ".join(text)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, root int")
    for size, percent in ((3, 85), (5, 80)):
        got = sorted(tuple(r) for r in near_duplicates(docs, shingle_words=size, min_percent=percent).collect())
        assert got == brute_force(rows, size, percent)


def test_large_family_is_cut_into_cells(spark, monkeypatch):
    import prepkit.llm.near_dup as near_dup
    monkeypatch.setattr(near_dup, "CELL_ROWS", 7)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i] + ["changed"] + base[i + 1:])) for i in range(60)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in got} == {0} and sum(r["kept"] for r in got) == 1


def test_repeated_and_null_ids(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (7, "other words altogether here now"), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or -1, r["n_shingles"], r["component_id"] or -1, r["kept"]) for r in got) == [
        (-1, 0, -1, True), (-1, 2, 7, False), (7, 1, 7, True), (7, 2, 7, True), (7, 2, 7, True)]


def test_one_row_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text, 1), (2, text + " more", 2), (2, text + " more", 3), (None, text, 4), (9, None, 5), (9, " \n", 6), (8, "a b", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root int")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"] or "") for r in kept.collect()) == [(2, text + " more"), (8, "a b"), (9, ""), (9, " \n")]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 300)] + [(1000, 1001), (5, 5), (None, 3)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(edges, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}


def test_signature_distance_grows_with_dissimilarity():
    assert signature_distance(0.95) < signature_distance(0.85) < signature_distance(0.8) < 64


def test_shingles_are_compared_as_numbers():
    texts = ["a b c d", "A b c d e", "a b", "a", "b a", "a b", "a b c a b c"]
    text, shingle = near_dup._shingle_numbers(texts, 3)
    words = [t.lower().split() for t in texts]
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} for w in words]
    assert shingle.dtype.kind == "i" and len(shingle) == sum(map(len, sets))
    # Shingles of one text alone don't count.
    shared = [{x for x in s if sum(x in other for other in sets) > 1} for s in sets]
    assert near_dup._intersections(text, shingle, len(texts)).tolist() == [[len(a & b) for b in shared] for a in shared]
