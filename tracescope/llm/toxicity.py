"""Toxicity of texts by a weighted lexicon.

Texts are folded first: look-alike letters and digits that stand for letters
become plain ones.  An Aho-Corasick automaton then finds all entries of the
lexicon in one pass.  An entry is the beginning of a word, so it covers the
word's endings; matches inside an exception phrase don't count.  The weight of
all matches and their weight for each hundred words give the score.

The lexicon, the exceptions and the score's coefficients are learned from a
labelled sample: an exception is an entry's word with one of its neighbours, where
the two stand mostly in harmless documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracescope.llm import logistic
from tracescope.llm.samples import texts_of

#: Labelled documents used for learning at most, and characters after which no more of a label are taken.
SAMPLE, CHARACTERS = 20_000, 50_000_000
#: Shortest and longest entry, documents with an entry or exception at least, and least log-odds of an entry.
SHORTEST, LONGEST, SEEN, ODDS = 4, 12, 8, 3.0

#: Cyrillic, Greek and other letters that look like Latin ones, and digits and signs written for letters.
_LOOKALIKES = str.maketrans(
    "аеорсухіјѕԁһкмтвнАЕОРСУХІЈЅКМТВН" "αοερτυικνΑΟΕΡΤΥΙΚΝΗΒΜΧΖ" "ıɡ" "0134578@$",
    "aeopcyxijsdhkmtbhaeopcyxijskmtbh" "aoeptuikvaoeptyiknhbmxz" "ig" "oieastbas")
_INVISIBLE = re.compile("[­​-‏⁠﻿]")
_GAP = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """Words of a text in plain lower case, each after one blank."""
    if not text:
        return " "
    if not text.isascii():
        text = _INVISIBLE.sub("", text)
    return " " + _GAP.sub(" ", text.translate(_LOOKALIKES).lower()).strip()


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Beginnings of words that toxic documents have far more often than others, with their log-odds."""
    seen = [Counter(), Counter()]
    for text, y in zip(texts, toxic):
        words = set(text.split())
        seen[int(y)].update({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)} if y else words)
    # Beginnings are counted in other documents only where toxic ones have them often enough.
    wanted = {p for p, n in seen[1].items() if n >= SEEN}
    others = Counter()
    for w, n in seen[0].items():
        others.update({w[:k]: n for k in range(SHORTEST, min(len(w), LONGEST) + 1) if w[:k] in wanted})
    bad, good = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    odds = {p: log((seen[1][p] + .5) / (bad + 1)) - log((others[p] + .5) / (good + 1)) for p in wanted}
    chosen: dict[str, float] = {}
    for p in sorted(odds, key=lambda p: (len(p), p)):
        if odds[p] >= ODDS and not any(p[:n] in chosen for n in range(SHORTEST, len(p))):
            chosen[p] = odds[p]
    return chosen


def phrases(text: str, lexicon: ahocorasick.Automaton) -> Iterator[str]:
    """The word of each match in a folded text, with the word before it and with the one after it."""
    for end, (length, _) in lexicon.iter(text) if len(lexicon) else ():
        begin = end - length + 1
        stop = text.find(" ", end + 1) % (len(text) + 1)
        if begin:
            yield text[text.rfind(" ", 0, begin) + 1:stop]
        if stop < len(text):
            yield text[begin + 1:text.find(" ", stop + 1) % (len(text) + 1)]


def learn_exceptions(texts: list[str], toxic: np.ndarray, lexicon: dict[str, float]) -> tuple[str, ...]:
    """Phrases around entries that are rarer in toxic documents than in others."""
    found, seen = automaton(lexicon), [Counter(), Counter()]
    for text, y in zip(texts, toxic):
        seen[int(y)].update(set(phrases(text, found)))
    bad, good = toxic.sum() + 1, (1 - toxic).sum() + 1
    return tuple(sorted(p for p, n in seen[0].items() if n >= SEEN and (seen[1][p] + .5) / bad < (n + .5) / good))


class Model(NamedTuple):
    lexicon: dict[str, float]
    exceptions: tuple[str, ...]
    coefficients: np.ndarray


def automaton(lexicon: dict[str, float], exceptions: tuple[str, ...] = ()) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.items():
        found.add_word(" " + entry, (len(entry) + 1, weight))
    for phrase in exceptions:
        found.add_word(fold(phrase), (len(fold(phrase)), None))
    if len(found):
        found.make_automaton()
    return found


def matches(text: str, lexicon: ahocorasick.Automaton) -> tuple[float, float]:
    """Weight of the matches in a folded text as a whole and for each hundred words, on a log scale."""
    if not len(lexicon):
        return 0.0, 0.0
    hits, safe = [], []
    for end, (length, weight) in lexicon.iter(text):
        if weight is not None:
            hits.append((end - length, end, weight))
        elif text[end + 1:end + 2] in ("", " "):
            safe.append((end - length, end, None))
    total = sum(w for a, b, w in hits if not any(s <= a and b <= e for s, e, _ in safe))
    return float(np.log1p(total)), float(np.log1p(100 * total / max(1, text.count(" "))))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Model from a sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    Labelled rows are taken in the order of their ids' hashes until there are
    SAMPLE of them, and each label's texts until they have CHARACTERS characters;
    only these texts are fetched.  Labels other than 0 and 1 and null texts are
    ignored.  Without labels the lexicon is empty and every score is 0.5.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE)
    texts, toxic = [], []
    for row in texts_of(docs, chosen, CHARACTERS).toLocalIterator():
        texts.append(fold(row["text"]))
        toxic.append(float(row["label"]))
    toxic = np.array(toxic)
    lexicon = learn_lexicon(texts, toxic)
    exceptions = learn_exceptions(texts, toxic, lexicon)
    found = automaton(lexicon, exceptions)
    x = np.array([matches(t, found) for t in texts]).reshape(-1, 2)
    return Model(lexicon, exceptions, logistic.fit(x, toxic, ridge=0.1))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and toxicity from 0 to 1 of each row of ``docs`` (doc_id, text).

    Null and empty texts match nothing.  Repeated rows are scored alike, each by itself.
    """
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = automaton(model.lexicon, model.exceptions)
        for part in parts:
            x = np.array([matches(fold(t), found) for t in part["text"]]).reshape(-1, 2)
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": logistic.predict(x, model.coefficients)})
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, "doc_id long, score double")
