import collections
import random

from tracescope.llm import repeats


def brute_force(texts, length=repeats.LENGTH):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((len(d), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts(seed=1):
    """Random letters with shared passages around the shortest length that counts, copies and periodic texts."""
    r = random.Random(seed)
    letters = lambda n: "".join(r.choices("abcdeé ", k=n))
    shared = [letters(n) for n in (150, 185, 195, 200, 205, 230, 290, 330, 700, 2000)]
    texts = []
    for _ in range(250):
        parts = []
        for _ in range(r.randint(1, 6)):
            s = r.choice(shared)
            a, b = sorted((r.randint(0, 40), r.randint(max(0, len(s) - 60), len(s))))
            parts += [letters(r.randint(0, 300)), s[a:b] if r.random() < .7 else s]
        texts.append("".join(parts))
    near = letters(1500)
    for _ in range(60):
        t = list(near)
        for _ in range(r.randint(0, 8)):
            t[r.randrange(len(t))] = r.choice("XYZ")
        texts.append("".join(t))
    return texts + [None, "", "short", "a" * 5000, "a" * 199, "ab" * 700, "xyz" * 67, letters(200)] + texts[:20] * 2


def test_matches_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "*", "1 as row", "'x' as bytes").repartition(7)
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    for i, (n, kept) in enumerate(brute_force(texts)):
        assert (got[i]["n_bytes"], bytes(got[i]["kept"])) == (n, kept), i
        assert sum(s["end"] - s["start"] for s in got[i]["removed"]) == n - len(kept)


def test_a_passage_in_very_many_surroundings(spark):
    # Too short to be repeated by itself; some texts share what stands around it too.
    r = random.Random(9)
    letters = lambda n: "".join(r.choices("abcdefgh", k=n))
    passage, around = letters(130), (letters(60), letters(60))
    texts = [letters(110) + passage + letters(110) for _ in range(repeats.CROWD + 200)]
    texts += [letters(20) + around[0] + passage + around[1] + letters(20) for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {x["doc_id"]: bytes(x["kept"]) for x in repeats.remove_repeats(docs).collect()}
    wanted = brute_force(texts)
    assert all(got[i] == kept for i, (_, kept) in enumerate(wanted)) and 30 < len(wanted[-1][1]) <= 40


def test_long_texts_are_parsed_in_pieces(spark):
    r = random.Random(5)
    long = "".join(r.choices("abcdefgh", k=2 * repeats.PIECE + 5000))
    edge = long[repeats.PIECE - 300:repeats.PIECE + 300]
    docs = spark.createDataFrame([(1, long), (2, "0" + edge + "1")], "doc_id long, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["removed"]] for r in repeats.remove_repeats(docs).collect()}
    assert got == {1: [(repeats.PIECE - 300, repeats.PIECE + 300)], 2: [(1, 601)]}


def test_last_strings_of_a_text_just_over_a_piece(spark):
    text = "".join(random.Random(6).choices("abcdefgh", k=repeats.PIECE + 150))
    end = text[-220:]
    docs = spark.createDataFrame([(1, text), (2, text), (3, "0" + end)], "doc_id long, text string")
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()} == {1: b"", 2: b"", 3: b"0"}


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "".join(random.Random(2).choices("abcdefgh", k=250))
    docs = spark.createDataFrame([(None, text), (None, text), (3, None)], "doc_id long, text string")
    assert sorted((str(r["doc_id"]), bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()) == [
        ("3", b""), ("None", b""), ("None", b"")]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_every_string_of_a_text_just_over_a_piece_is_parsed():
    for seed in range(5):
        text = random.Random(seed).randbytes(repeats.PIECE + 150)
        assert sum(int((more + 1).sum()) for *_, more in repeats._parse(text)) == len(text) - repeats.LENGTH + 1
