from base64 import b64encode
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.conftest import data_dir
from tracescope.llm import languages as L
from tracescope.llm import queries

#: Made-up texts of two invented languages.
TEXTS = {"aa": "Lorola rilo! Lalo 12 rola lorolo.", "bb": "Stumk keft-mukst teft, KUMST mefk."}


@pytest.fixture
def vocabulary(tmp_path):
    pieces = [" lo", "lo", "ro", "la", "ri", " stu", "mk", "ef", "st", "umk", "k", "t", "a", "o", "l", "r", " 12", "!"]
    path = tmp_path / "pieces"
    path.write_text("".join(f"{b64encode(p.encode()).decode()} {i}\n" for i, p in enumerate(pieces)))
    return str(path)


def _by_hand(word, chance, row):
    """Sum over all ways to cut the word, each written out."""
    word = " " + word
    total = 0
    for n in range(len(word)):
        for cuts in combinations(range(1, len(word)), n):
            parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]
            rows = [row.get(p, 1 if len(p) == 1 else 0) for p in parts]
            total = total + np.prod(chance[rows], axis=0)
    return total


def test_every_segmentation_counts(vocabulary):
    pieces = L.read_pieces(vocabulary)
    assert " 12" not in pieces and "!" not in pieces
    model = L.learn({k: Counter(L.words(t)) for k, t in TEXTS.items()}, pieces)
    assert np.allclose(model.chance.sum(axis=0), 1) and (model.chance[0] == 0).all()
    row = {p: i + 2 for i, p in enumerate(pieces)}
    scores = L.WordScores(model)
    for word in ("lorola", "stumk", "xyz", "a"):
        scores.add({word})
        assert np.allclose(scores.of([word]), np.log(_by_hand(word, model.chance, row)))


def test_learning_raises_the_likelihood(vocabulary, monkeypatch):
    counts = {k: Counter(L.words(t)) for k, t in TEXTS.items()}

    def likelihood(rounds):
        monkeypatch.setattr(L, "ROUNDS", rounds)
        scores = L.WordScores(L.learn(counts, L.read_pieces(vocabulary)))
        scores.add(set().union(*counts.values()))
        return sum(scores.of(list(c.elements()))[k] for k, c in enumerate(counts.values()))
    assert likelihood(0) < likelihood(1) < likelihood(3)


def test_odd_texts(spark, vocabulary):
    rows = [(k, t, k2) for k, (k2, t) in enumerate(TEXTS.items())]
    labelled = spark.createDataFrame(rows + [(7, None, "cc"), (8, "lolo", None), (0, TEXTS["aa"], "aa")],
                                     "doc_id long, text string, lang string")
    model = L.train(labelled, vocabulary)
    assert model.languages == ["aa", "bb"]
    asked = [(1, None), (2, ""), (3, "12 + 3!"), (4, "lorola " * 50_000), (5, "stumk" * 20_000), (5, "Keft"), (None, "rilo")]
    got = L.predict(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()
    assert [r["lang_pred"] for r in got] == ["und", "und", "und", "aa", "bb", "bb", "aa"]
    assert all(0 <= r["score"] <= 1 for r in got) and got[0]["score"] == 0


def test_without_labels_nothing_is_predicted(spark, vocabulary):
    docs = spark.createDataFrame([(1, "lorola")], "doc_id long, text string")
    model = L.train(spark.createDataFrame([], "doc_id long, text string, lang string"), vocabulary)
    assert [r["lang_pred"] for r in L.predict(docs, model).collect()] == ["und"]
    assert L.predict(docs.limit(0), model).collect() == []


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = queries.document_languages(spark, folder).join(known, "doc_id").toPandas()
    held = got[got["held_out"]]
    assert len(got) == known.count() and len(held) > 100
    assert (held["lang"] == held["lang_pred"]).mean() > 0.98
