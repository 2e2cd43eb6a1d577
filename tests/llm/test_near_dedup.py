import random

import numpy as np

from tracescope.llm.near_dedup import drop_near_duplicates, least_matches, minhashes, near_duplicates, signature
from tracescope.llm.shingles import WordHashes, shingle_set


def shingles(text, size=5):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute_force(rows, percent=85):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        least[find(i)] = min(d, least.get(find(i), d))
    return {(d, len(s), least[find(i)], d == least[find(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets))}


def made_up_corpus(seed=3):
    """Random words, with groups of copies that differ by zero to six edits."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    rows, base = [], [[word() for _ in range(r.randint(90, 160))] for _ in range(40)]
    for k in range(700):
        w = list(base[0] if k % 3 == 0 else r.choice(base))
        for _ in range(r.randint(0, 6)):
            at = r.randrange(len(w))
            w[at:at + 1] = r.choice(([], [word()], [word(), word()]))
        if k % 10 == 0:
            w = w[:len(w) * 9 // 10]
        rows.append((k * 3, " ".join(w)))
    texts = [None, "", " \t\n", "one two", "ONE\ttwo", "one two three four five", "é è", "É è", "x " * 5000, "x " * 9000]
    return rows + [(10_000 + i, t) for i, t in enumerate(texts)]


def test_matches_brute_force(spark):
    rows = made_up_corpus()
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "'x' as bucket")
    got = {tuple(r) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "a b c"), (None, "alone here"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in near_duplicates(docs).collect())))
    assert got == sorted(map(str, [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 1, 1, False),
                                   (None, 1, None, True), (3, 0, 3, True), (3, 0, 3, True)]))
    assert near_duplicates(docs.limit(0)).count() == 0
    left = drop_near_duplicates(docs.selectExpr("*", "'k' as component_id"))
    assert left.columns == ["doc_id", "text", "component_id"]
    assert sorted(map(str, (r["doc_id"] for r in left.collect()))) == ["1", "3", "None", "None"]


def test_pruning_keeps_what_may_be_similar():
    assert [least_matches(n, 85, 1e-6) for n in (20, 100)] == [8, 67]
    assert least_matches(100, 85, 1e-3) > least_matches(100, 85, 1e-9)


def test_unrelated_long_texts_are_pruned_at_once():
    texts = [" ".join(f"{name}{i}" for i in range(3000)) for name in "ab"]
    a, b = (np.frombuffer(signature(minhashes(shingle_set(t, 5, WordHashes()))), np.uint8) for t in texts)
    assert (a[:20] == b[:20]).sum() < least_matches(20, 85, 1e-6) and (a == b).sum() < 10
