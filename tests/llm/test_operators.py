import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracescope.llm import (
    fingerprints, line_dedup, logistic, mixing, neighbours, packing, quality, toxicity, url_filter)

WORDS = ["bear", "river", "stone", "cloud", "green", "walks", "under", "seven", "maple", "light", "north", "quiet"]


def sentence(r, n=30):
    return " ".join(r.choices(WORDS, k=n)).capitalize() + "."


def docs_of(spark, texts, **more):
    rows = [(i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({k: F.expr(v) for k, v in more.items()})


# Packing

def test_packing_is_an_exact_round_trip(spark):
    r = random.Random(1)
    texts = ["".join(r.choices("abé \n", k=r.choice((1, 30, 500, 2047, 2048, 5000, 40_000)))) for _ in range(300)]
    texts += [None, "", "twice"]
    docs = docs_of(spark, texts, length="1", pieces="'x'", group="2")
    rows = packing.pack(docs.union(docs.where("text = 'twice'"))).collect()
    pieces = {}
    for s in rows:
        assert s["used"] == sum(len(p["text"]) + 1 for p in s["pieces"]) <= s["length"]
        assert s["length"] == min(n for n in packing.LENGTHS if n >= s["used"])
        for p in s["pieces"]:
            pieces.setdefault(p["doc_id"], []).append((p["start"], p["text"]))
    assert pieces.pop(len(texts) - 1) == [(0, "twice")] * 2
    assert {i: "".join(t for _, t in sorted(p)) for i, p in pieces.items()} == {
        i: t for i, t in enumerate(texts[:-1]) if t}
    assert packing.pack(docs.limit(0)).count() == 0


def test_best_fit_fills_the_fullest_sequence_and_shrinks():
    assert packing.best_fit(np.array([7, 3, 1]), (4, 8)) == [(8, [0, 2]), (4, [1])]
    r = np.random.default_rng(0)
    sizes = r.integers(1, 3000, 2000)
    bins = packing.best_fit(sizes)
    assert sorted(i for _, b in bins for i in b) == list(range(2000))
    assert sizes.sum() > 0.95 * sum(n for n, _ in bins)


# Boilerplate lines

def test_boilerplate_matches_brute_force(spark):
    r = random.Random(2)
    common = ["Subscribe now", "All rights reserved", "Read more", "Home"]
    texts = ["\n".join([sentence(r, 5), r.choice(common), f"line {r.randrange(12)} ", ""]) for _ in range(200)]
    texts += [texts[0]] * 60 + [None, ""]
    sites = [None if i % 3 == 0 else f"s{i % 2}" for i in range(len(texts))]
    rows = [(i, t, s) for i, (t, s) in enumerate(zip(texts, sites))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {"site": F.lit("z"), "lines": F.lit(1)})
    got = line_dedup.drop_boilerplate(docs, ratio=0.1)
    assert got.columns == docs.columns
    pages = {s: {t for t, o in zip(texts, sites) if o == s} for s in set(sites)}
    counts = {s: Counter(x for t in p for x in {x.strip(" ") for x in (t or "").split("\n")}) for s, p in pages.items()}
    bad = {(s, x) for s, c in counts.items() for x, n in c.items() if x and n >= 5 and n > 0.1 * len(pages[s])}
    assert bad
    for row in got.collect():
        t, s = texts[row["doc_id"]], sites[row["doc_id"]]
        assert row["text"] == (None if t is None else "\n".join(x for x in t.split("\n") if (s, x.strip(" ")) not in bad))


def test_lines_on_a_few_percent_of_pages_are_boilerplate(spark):
    texts = [f"page {i}" + "\nAll rights reserved" * (i % 33 == 0) + "\nSeen four times" * (i % 100 == 0) for i in range(400)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(docs_of(spark, texts, source="'s'")).collect()}
    assert got == {i: t.replace("\nAll rights reserved", "") for i, t in enumerate(texts)}


# Nearest neighbours

def test_neighbours_recall_scores_and_odd_vectors(spark):
    r = np.random.default_rng(4)
    x = r.normal(size=(1500, 24)).astype(np.float32)
    x[700:1100] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (None, x[0].tolist())]
    vectors = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    got = {}
    for q in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(q["query_id"], []).append((q["rank"], q["vec_id"], q["score"]))
    assert set(got) == set(range(0, 1500, 20))
    x, hits = x.astype(float), 0
    for q, found in got.items():
        found.sort()
        assert [f[0] for f in found] == list(range(1, 21)) and found == sorted(found, key=lambda f: (-f[2], f[1]))
        assert np.allclose([f[2] for f in found], x[[f[1] for f in found]] @ x[q])
        s = x @ x[q]
        s[q] = -np.inf
        hits += len({f[1] for f in found} & set(np.lexsort((np.arange(1500), -s))[:20]))
    assert hits / (20 * len(got)) >= 0.9
    few = neighbours.nearest_neighbours(vectors.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3]
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_a_longer_vector_does_not_displace_the_others(spark):
    x = np.random.default_rng(5).normal(size=(60, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, [1.0] * 9), (3, [-9.0] * 7)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 5)
    found = {(r["query_id"], r["vec_id"]) for r in got.collect()}
    assert {q for q, _ in found} == set(range(5)) and len(found) == 100 and all(v < 60 for _, v in found)


# Toxicity (the insults are made up for the test)

def toxicity_model(spark, rows):
    docs = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(rows)], "doc_id long, text string, toxic int")
    return toxicity.train(docs.drop("toxic"), docs.drop("text"))


def test_toxicity_learns_words_and_sees_through_spelling(spark):
    r = random.Random(6)
    rows = []
    for i in range(600):
        bad = i % 4 == 0
        more = " you zorgling blartface " if bad else " the zorg garden " if i % 40 == 1 else " "
        rows.append((sentence(r) + more + sentence(r), int(bad)))
    model = toxicity_model(spark, rows)
    assert "zorg garden" in model.exceptions and not any("blart" in e for e in model.exceptions)
    texts = [sentence(r), sentence(r) + " Z0rgl1ng!", "bl\u0430rtfaces " + sentence(r), None, "", sentence(r) + " zorg garden",
             sentence(r) + " zorg gardeners"]
    docs = docs_of(spark, texts, score="'clashing'", label="1")
    got = {s["doc_id"]: s["score"] for s in toxicity.score(docs.union(docs), model).collect()}
    assert [got[i] >= 0.5 for i in range(7)] == [False, True, True, False, False, False, True]


def test_toxicity_learns_from_long_texts(spark):
    r = random.Random(10)
    rows = [(sentence(r, 1200) + " zorgling" * (i % 4 == 0), int(i % 4 == 0)) for i in range(80)]
    assert min(len(t) for t, _ in rows) > 5000 and list(toxicity_model(spark, rows).lexicon) == ["zorg"]


def test_toxicity_without_labels(spark):
    model = toxicity_model(spark, [])
    assert [r["score"] for r in toxicity.score(docs_of(spark, ["a"]), model).collect()] == [0.5]
    assert toxicity.score(docs_of(spark, ["a"]).limit(0), model).collect() == []


# Quality

def test_quality_finds_junk_without_labels(spark):
    r = random.Random(7)
    words = ["".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(3000)]
    sentence = lambda r, n=30: " ".join(r.choices(words, k=n)).capitalize() + "."
    junk = [lambda: sentence(r).upper().replace(" ", "!! "), lambda: "buy " * 40, lambda: sentence(r).replace(" ", " | "),
            lambda: sentence(r).replace(" ", "%%% ")]
    texts = [r.choice(junk)() if i % 6 == 0 else sentence(r, r.randint(5, 80)) for i in range(900)] + [None, "", "  "]
    kept = quality.drop_low_quality(docs_of(spark, texts, score="1", votes="'x'"))
    assert kept.columns == ["doc_id", "text", "score", "votes"]
    assert {x["doc_id"] for x in kept.collect()} == {i for i in range(900) if i % 6}
    assert quality.drop_low_quality(docs_of(spark, ["a"]).limit(0)).count() == 0


def test_logistic_fit_recovers_coefficients():
    r = np.random.default_rng(1)
    x = r.normal(size=(20_000, 2))
    y = (r.random(20_000) < 1 / (1 + np.exp(-(x @ [1.0, -2.0] + 0.5)))).astype(float)
    assert np.allclose(logistic.fit(x, y), [1, -2, 0.5], atol=0.1)


# Fingerprints

def test_fingerprints_estimate_and_merge(spark):
    r = random.Random(8)
    words = [f"w{r.randrange(10**6)}" for _ in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    one = spark.createDataFrame([(a, b, "", None, "Two words", "two  WORDS")], "a string, b string, e string, n string, s string, t string")
    p = {c: fingerprints.fingerprint(F.col(c)) for c in one.columns}
    got = one.select(
        fingerprints.resemblance(p["a"], p["b"]).alias("r"), fingerprints.containment(p["a"], p["b"]).alias("c"),
        fingerprints.distinct_shingles(p["a"]).alias("n"), fingerprints.resemblance(p["e"], p["n"]).alias("empty"),
        (p["s"] == p["t"]).alias("same"), fingerprints.resemblance(p["a"], p["e"]).alias("none"),
        (fingerprints.merged(p["a"], p["a"]) == p["a"]).alias("merged")).first()
    assert abs(got["r"] - 1 / 3) < 0.2 and abs(got["c"] - 0.5) < 0.25 and abs(got["n"] / 1996 - 1) < 0.4
    assert (got["empty"], got["same"], got["none"], got["merged"]) == (1.0, True, 0.0, True)


def test_long_texts_are_packed_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHARACTERS", 100_000)
    docs = spark.range(30).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 40_000).alias("text"))
    packed = packing.pack(docs)
    assert packed.selectExpr("sum(used - size(pieces))").first()[0] == 30 * 40_000
    # A group of its own for about two documents: no sequence mixes pieces of very many.
    alone = packed.select(F.size(F.array_distinct("pieces.doc_id")).alias("n")).agg(F.max("n")).first()[0]
    assert alone < 8


def test_next_row_over_ranges(spark):
    ids = [5, 1, 9, 10**12, -4, 70, 71, 72]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    got = {r["doc_id"]: r["next"]["text"] for r in fingerprints.with_next(docs, "doc_id", ["text"]).collect()}
    ids.sort()
    assert got == {a: str(b) for a, b in zip(ids, ids[1:] + ids[:1])}
    assert fingerprints.with_next(docs.limit(0), "doc_id", ["text"]).count() == 0


# Mixing

def test_mix_meets_targets(spark):
    r = random.Random(9)
    sources = ["a"] * 300 + ["b"] * 100 + ["c"] * 80 + [None] * 20
    rows = [(i, s, sentence(r, r.randint(1, 60)) if i % 50 else None) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.take(docs).collect()
    sizes, taken = Counter(), Counter()
    for g in got:
        assert 0 <= g["taken"] <= 2 * g["size"]
        sizes[g["source"]] += g["size"]
        taken[g["source"]] += g["taken"]
    # Weights 5, 2, 1, 5 share one and a half times all words, each source at most twice its own.
    left, open_, target = 1.5 * sum(sizes.values()), dict(zip(["a", "b", "c", None], (5, 2, 1, 5))), {}
    while open_:
        level = left / sum(open_.values())
        full = [s for s, w in open_.items() if level * w > 2 * sizes[s]]
        for s in full or list(open_):
            target[s] = 2 * sizes[s] if full else level * open_[s]
            left -= target[s] if full else 0
            del open_[s]
    for g in got:
        assert g["source_size"] == sizes[g["source"]] and g["target"] == pytest.approx(target[g["source"]])
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 1
    dealt = {g["doc_id"]: g for g in mixing.received(docs, levels=3).collect()}
    assert {i: g["taken"] for i, g in dealt.items()} == {g["doc_id"]: g["taken"] for g in got} and len(dealt) == len(got)
    for g in dealt.values():
        assert len(g["shards"]) == (-(-g["taken"] // g["size"]) if g["taken"] else 0)
    # Each shard gets about an eighth of the words.
    words = Counter()
    for g in dealt.values():
        for k, shard in enumerate(g["shards"]):
            words[shard] += min(g["size"], g["taken"] - k * g["size"])
    assert set(words) == set(range(8)) and max(words.values()) < 2 * sum(words.values()) / 8
    mixed = Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    assert max(mixed.values()) <= 2 and mixed == Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    named = docs.withColumns({c: F.lit(1) for c in ("shard", "pass", "size", "block", "_placed")})
    assert mixing.mixed_documents(named).columns == named.columns
    assert Counter(r["doc_id"] for r in mixing.mixed_documents(named).collect()) == mixed
    assert mixing.received(docs.limit(0)).count() == 0 == mixing.mixed_documents(docs.limit(0)).count()


# Addresses

def test_url_parts_rules_and_model(spark):
    rules = [url_filter.Rule("org", "/", True), url_filter.Rule("bad.org", "/x", False)]
    urls = ["HTTP://News.BAD.org/x1?q=://b", "http://bad.org/y", "no scheme", None, "a://Q.org", "x://h.net#f", "http://xorg/x"]
    urls += [f"http://site{i}.org/story/{i}" for i in range(200)] + [f"http://bad.org/x/casino{i}" for i in range(200)]
    urls += ["http://site.net/story/7", "http://q.net/x/casino5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[0] == ("news.bad.org", "/x1", "bad.org/x", "block") and got[1] == ("bad.org", "/y", "org/", "allow")
    assert got[2] == ("", "", None, "block") == got[3] and got[5][:3] == ("h.net", "", None)
    assert got[4][:3] == ("q.org", "", None) and got[6][:3] == ("xorg", "/x", None)
    assert (got[len(urls) - 2][3], got[len(urls) - 1][3]) == ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
