"""Language of texts by unigram models of word pieces, with all segmentations counted.

The pieces come from a fixed public vocabulary.  Each language has a probability
for every piece.  A word can be cut into pieces in many ways; its probability in
a language is the sum over all of them, found by a forward algorithm that runs
over many words at once.  No piece reaches over the end of a word, so a text's
probability is the product of its words', and a word that occurs again costs one
look-up.

Piece probabilities are learned from a bounded sample of labelled texts by
expectation-maximisation over the same segmentations.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracescope.llm.samples import texts_of

#: Documents of each language used for learning at most, and characters after which no more are taken.
SAMPLE, CHARACTERS = 500, 1_000_000
ROUNDS = 4
#: Occurrences that every piece is given beforehand in each language.
PRIOR = 0.05
#: Letters read as one word at most, so that probabilities stay in range; longest piece with its blank.
WORD_LETTERS, PIECE_LETTERS = 32, 16
#: Words that a task remembers before it starts afresh, and texts that it scores at a time.
MEMORY, TEXTS = 200_000, 500
UNDETERMINED = "und"

_WORD = re.compile(rf"[^\W\d_]{{1,{WORD_LETTERS}}}")
_PIECE = re.compile(rf" ?[^\W\d_]{{1,{PIECE_LETTERS - 1}}}| ")
#: Rows of the probabilities for strings that are no piece, and for letters that are none.
_NOTHING, _LETTER = 0, 1


def words(text: str | None) -> list[str]:
    """Runs of letters in lower case; longer ones than WORD_LETTERS are several words."""
    return _WORD.findall(text.lower()) if text else []


def read_pieces(path: str) -> list[str]:
    """Pieces in a vocabulary file with a base64 piece and its rank on every line.

    Pieces are taken in lower case.  Those that begin a word begin with a blank.
    Pieces with anything but letters are left out.
    """
    with open(path, encoding="ascii") as lines:
        found = {b64decode(line.split()[0]).decode("utf-8", "replace").lower() for line in lines}
    return sorted(p for p in found if _PIECE.fullmatch(p))


class Pieces:
    """The pieces as a tree of letters, walked for many words at once."""

    def __init__(self, pieces: list[str]):
        nodes = {p[:n] for p in pieces for n in range(1, len(p) + 1)}
        number = {"": 0} | {node: k for k, node in enumerate(sorted(nodes), 1)}
        edges = sorted((number[node[:-1]] << 21 | ord(node[-1]), number[node]) for node in nodes)
        #: Node and next letter in one number, in rising order, and the node reached.
        self.edges, self.reached = (np.array(c, np.int64) for c in zip(*edges))
        #: Row of the piece that ends at a node.
        self.row = np.full(len(number), _NOTHING, np.int32)
        self.row[[number[p] for p in pieces]] = np.arange(len(pieces)) + _LETTER + 1

    def step(self, node: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Node reached from each by a letter, -1 where no piece goes on so."""
        wanted = node << 21 | letter
        place = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
        return np.where(self.edges[place] == wanted, self.reached[place], -1)


class Lattice:
    """All segmentations of words of one length."""

    def __init__(self, same_length: list[str], pieces: Pieces):
        self.words, self.end = len(same_length), len(same_length[0]) + 1
        letters = np.frombuffer("".join(" " + w for w in same_length).encode("utf-32-le"), np.uint32).reshape(
            self.words, self.end).T.astype(np.int64)
        #: Where pieces begin and end, which words have one there, and its row.
        self.steps: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        for begin in range(self.end):
            at, node = np.arange(self.words), np.zeros(self.words, np.int64)
            for end in range(begin + 1, min(begin + PIECE_LETTERS, self.end) + 1):
                node = pieces.step(node, letters[end - 1][at])
                row = np.where(node < 0, _NOTHING, pieces.row[node])
                if end == begin + 1:
                    row = np.where(row == _NOTHING, _LETTER, row)
                self.steps.append((begin, end, at[row > 0], row[row > 0]))
                at, node = at[node >= 0], node[node >= 0]
                if not len(at):
                    break

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Probability of the first k letters of each word in each language, for every k."""
        a = np.zeros((self.end + 1, self.words, chance.shape[1]))
        a[0] = 1
        for begin, end, at, piece in self.steps:
            a[end][at] += a[begin][at] * chance[piece]
        return a

    def expected(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of every piece, with words occurring ``counts`` times in each language."""
        a = self.forward(chance)
        b = np.zeros_like(a)
        b[self.end] = counts / a[self.end]
        used = []
        for begin, end, at, piece in reversed(self.steps):
            onward = chance[piece] * b[end][at]
            b[begin][at] += onward
            used.append(a[begin][at] * onward)
        pieces = np.concatenate([piece for *_, piece in reversed(self.steps)])
        return np.stack([np.bincount(pieces, u, len(chance)) for u in np.concatenate(used).T], axis=1)


def lattices(several: Iterable[str], pieces: Pieces) -> Iterator[tuple[list[str], Lattice]]:
    by_length: dict[int, list[str]] = {}
    for w in several:
        by_length.setdefault(len(w), []).append(w)
    for same_length in by_length.values():
        yield same_length, Lattice(same_length, pieces)


class Model(NamedTuple):
    languages: list[str]
    pieces: list[str]
    #: One row for each piece, one column for each language.
    chance: np.ndarray


class WordScores:
    """Logarithm of each word's probability in each language, kept for as long as the word is remembered."""

    def __init__(self, model: Model):
        self.chance, self.pieces = model.chance, Pieces(model.pieces)
        self.place: dict[str, int] = {}
        self.score = np.empty((0, len(model.languages)))

    def add(self, several: set[str]) -> None:
        if len(self.place) > MEMORY:
            self.place, self.score = {}, self.score[:0]
        found = [self.score]
        for same_length, lattice in lattices(several.difference(self.place), self.pieces):
            self.place.update(zip(same_length, range(len(self.place), len(self.place) + len(same_length))))
            found.append(np.log(lattice.forward(self.chance)[-1]))
        self.score = np.concatenate(found)

    def of(self, text: list[str]) -> np.ndarray:
        return self.score[np.fromiter(map(self.place.__getitem__, text), np.int64, len(text))].sum(axis=0)


def _chances(uses: np.ndarray) -> np.ndarray:
    uses = uses + PRIOR
    uses[_NOTHING] = 0
    return uses / uses.sum(axis=0)


def learn(counts: dict[str, Counter], pieces: list[str]) -> Model:
    """Model from the number of times that each word occurs in each language."""
    languages = sorted(counts)
    known = sorted(set().union(*counts.values())) if counts else []
    cut = [(np.array([[counts[k][w] for k in languages] for w in same_length], float), lattice)
           for same_length, lattice in lattices(known, Pieces(pieces))]
    chance = _chances(np.zeros((len(pieces) + _LETTER + 1, len(languages))))
    for _ in range(ROUNDS):
        chance = _chances(sum((lattice.expected(chance, n) for n, lattice in cut), np.zeros_like(chance)))
    return Model(languages, pieces, chance)


def train(labelled: DataFrame, vocabulary: str) -> Model:
    """Model of every language in ``labelled`` (doc_id, text, lang).

    Of each language, documents are taken in the order of their ids' hashes until
    there are SAMPLE of them or their texts have CHARACTERS characters.  Rows
    without a language or a text are ignored.  ``vocabulary`` is a file for
    ``read_pieces`` that only the driver reads.
    """
    first = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.where("lang is not null").select("doc_id", F.col("lang").alias("label")).distinct()
              .withColumn("place", F.row_number().over(first)).where(F.col("place") <= SAMPLE).drop("place"))
    counts: dict[str, Counter] = {}
    for row in texts_of(labelled, chosen, CHARACTERS).toLocalIterator():
        counts.setdefault(row["label"], Counter()).update(words(row["text"]))
    return learn(counts, read_pieces(vocabulary))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score of each row of ``docs`` (doc_id, text).

    The score is the probability of the language among those of the model, all
    being equally likely beforehand.  A text that is null or has no letter is
    ``und`` with score 0, and so is every text if no language has been learned.
    Repeated rows are judged alike, each by itself.
    """
    languages = np.array([*model.languages, UNDETERMINED], object)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordScores(model)
        for part in parts:
            for at in range(0, len(part), TEXTS):
                piece = part.iloc[at:at + TEXTS]
                texts = [words(t) if model.languages else [] for t in piece["text"]]
                known.add(set().union(*texts))
                best, score = [], []
                for text in texts:
                    if not text:
                        best.append(-1)
                        score.append(0.0)
                        continue
                    total = known.of(text)
                    best.append(int(total.argmax()))
                    score.append(float(1 / np.exp(total - total.max()).sum()))
                yield pd.DataFrame({"doc_id": piece["doc_id"], "lang_pred": languages[best], "score": score})
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        run, "doc_id long, lang_pred string, score double")
