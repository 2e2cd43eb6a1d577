"""Quality of documents without labels: heuristic labellers, weighed by how they agree.

Each labeller looks at one sign of junk and says good, bad or nothing.
Expectation-maximisation over the votes on all documents estimates how often each
labeller is right, and so the probability that a document with given votes is
good.  These posterior labels train a linear scorer on hashed shapes of text,
which then judges every document, also those on which the labellers are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracescope.llm import logistic

#: Documents that train the scorer, about; at most twice as many.
SAMPLE = 10_000
#: Features that shapes of text are hashed to.
FEATURES = 256
#: For each labeller, the value up to which a text is good, and from which it is bad.
LABELLERS = {
    "capitals": (0.1, 0.3),     # share of the characters
    "repeats": (0.05, 0.2),     # share of words equal to the word before
    "symbols": (0.02, 0.1),     # signs right after another sign, for each word
    "separators": (0.02, 0.1),  # share of words that are a single sign
    "sameness": (0.3, 0.6),     # 1 - log(distinct words) / log(words), from 20 words on
}
#: Assumed at first: share of good documents, and how often a labeller finds its sign on bad ones.
GOOD, SIGNS = 0.8, 0.3
#: Share of good documents on which a labeller may find its sign at most.
ALARMS = 0.002

SPACE, LOWER, UPPER, DIGIT, SIGN = range(5)
#: Class of each byte of UTF-8 text; signs are told apart in twelve classes.
_CLASSES = np.array([SPACE if chr(b).isspace() else UPPER if 65 <= b <= 90 else DIGIT if 48 <= b <= 57
                     else LOWER if b >= 128 or 97 <= b <= 122 else SIGN + b % 12 for b in range(256)], np.uint8)


def describe(text: str | None) -> tuple[int, np.ndarray]:
    """Votes as digits of base 3 (0 nothing, 1 good, 2 bad), and shares of hashed shapes.

    A shape is three classes of characters in a row, where letters of one case,
    digits or blanks in a row are one.  The last feature is the share of words
    that repeat the word before.
    """
    words = (text or "").split()
    if not words:
        return 0, np.zeros(FEATURES, np.float32)
    n = len(words)
    c = _CLASSES[np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)]
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    sign = c >= SIGN
    alone = sign[1:-1] & (c[:-2] == SPACE) & (c[2:] == SPACE)
    values = ((c == UPPER).sum() / (c != SPACE).sum(), repeats, (sign[1:] & sign[:-1]).sum() / n, alone.sum() / n,
              1 - np.log(len(set(words))) / np.log(n) if n >= 20 else None)
    votes = 0
    for value, (good, bad) in zip(values, LABELLERS.values()):
        votes = 3 * votes + (0 if value is None else 1 if value <= good else 2 if value >= bad else 0)
    c = c[np.append(True, (c[1:] != c[:-1]) | sign[1:])].astype(np.uint32)
    shapes = (c[:-2] << 8 | c[1:-1] << 4 | c[2:]) * np.uint32(2654435761) >> np.uint32(16)
    features = np.bincount(shapes % (FEATURES - 1), minlength=FEATURES) / max(1, len(shapes))
    features[-1] = repeats
    return votes, features.astype(np.float32)


def posterior(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that documents with each pattern of votes are good, by expectation-maximisation."""
    digits = votes[:, None] // 3 ** np.arange(len(LABELLERS))[::-1] % 3
    # Chance of each vote by class (good, bad), labeller and vote; silence says nothing.
    chance = np.stack([np.tile([1.0, 1 - s, s], (len(LABELLERS), 1)) for s in (ALARMS, SIGNS)])
    share = np.array([GOOD, 1 - GOOD])
    for _ in range(100):
        each = np.log(share) + np.stack([np.log(c[np.arange(len(LABELLERS)), digits]).sum(axis=1) for c in chance], 1)
        p = np.exp(each - each.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        weight = p * counts[:, None]
        share = (weight.sum(axis=0) + 1) / (weight.sum() + 2)
        for k, most in enumerate((ALARMS, 1.0)):
            good, bad = (((digits == v) * weight[:, [k]]).sum(axis=0) + 0.1 for v in (1, 2))
            chance[k, :, 2] = np.minimum(bad / (good + bad), most)
            chance[k, :, 1] = 1 - chance[k, :, 2]
    return p[:, 0]


def _scores(texts, coefficients: np.ndarray) -> np.ndarray:
    x = np.array([describe(t)[1] for t in texts], float).reshape(-1, FEATURES)
    return np.where(x.any(axis=1), logistic.predict(x, coefficients), 0.0)


def _votes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        found = [describe(t) for t in part["text"]]
        yield pd.DataFrame({"votes": [v for v, _ in found], "features": [
            f.tobytes() if s else None for (_, f), s in zip(found, part["sampled"])]})


def train(docs: DataFrame) -> np.ndarray:
    """Coefficients of the scorer, from the votes on all documents and the features of a sample of them."""
    rows = docs.count()
    sampled = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(rows, 1))) < SAMPLE
    seen = docs.where("text is not null").select("text", sampled.alias("sampled")).mapInPandas(
        _votes, "votes int, features binary")
    # At most 3 patterns of votes for each labeller multiplied, and twice SAMPLE rows with features.
    patterns = seen.groupBy("votes").agg(F.count(F.lit(1)).alias("n"), F.collect_list("features").alias("features"))
    found = patterns.toPandas()
    if not len(found):
        return np.zeros(FEATURES + 1)
    good = posterior(found["votes"].to_numpy(), found["n"].to_numpy(float))
    x = [np.frombuffer(f, np.float32) for fs in found["features"] for f in fs]
    y = np.repeat(good, found["features"].map(len))
    return logistic.fit(np.array(x, float).reshape(-1, FEATURES), y, ridge=0.01)


def score(docs: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """doc_id and quality from 0 to 1 of each row; 0 for texts without words."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": _scores(part["text"], coefficients)})
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, "doc_id long, score double")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least 0.5, with all their columns; texts without words go."""
    coefficients = train(docs)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield part.filter(pa.array(_scores(part["text"].to_pylist(), coefficients) >= 0.5))
    return docs.mapInArrow(run, docs.schema)
