"""Hard negatives: rows of other labels that are nearly as close to an anchor as its positives.

Closeness is the inner product.  An extra component gives all candidates the same
norm, so that a large product means a short distance, and distances allow a cover
tree: each node has a centre and a radius that covers all below it, and nodes get
smaller from level to level.  From the centre and radius follow the least and the
greatest product of an anchor with anything in the node.

The upper level is spread over the cluster: centres fitted to a bounded sample
divide all rows into cells.  An anchor asks only the cells that can hold something
it looks for.  There a queue opens the most promising nodes first and skips those
that lie outside the anchor's windows or below the best rows found so far.  Leaves
are compared exactly, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracescope.llm.meeting import meet
from tracescope.session import cut_lineage

#: Rows that centres are fitted to at most, cells at most, and rows of a cell that stay together on average.
SAMPLE, CELLS, BLOCK = 4096, 1024, 4096
#: Anchors for each copy of the candidates.
ANCHORS = 100_000
#: Parts that a node is divided into, and rows from which on it is.
PARTS, LEAF = 8, 128
#: Beyond any product.
FAR = 2**62


class Windows(NamedTuple):
    """Products that anchors look for: one row for each anchor, one column for each window."""

    least: np.ndarray
    most: np.ndarray


class Space(NamedTuple):
    """Candidates with a further component that brings all of them to the norm ``reach``."""

    reach: float

    def lift(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack((x, np.sqrt(np.maximum(0, self.reach**2 - np.einsum("ij,ij->i", x, x)))))

    def products(self, q: np.ndarray, centres: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest product of each ``q`` with anything within ``radius`` of each lifted centre."""
        norm = np.linalg.norm(q, axis=1)[:, None]
        product = q @ centres[:, :-1].T
        # Stretched to the same norm, an anchor's products follow from its distances.
        stretch = np.maximum(norm, 1e-9) / max(self.reach, 1e-9)
        apart = np.sqrt(np.maximum(0, 2 * self.reach**2 - 2 * product / stretch))
        nearest, furthest = np.maximum(0, apart - radius), apart + radius
        room = 1e-9 * norm * self.reach + 1e-6
        return (np.maximum(product - norm * radius, stretch * (self.reach**2 - furthest**2 / 2)) - room,
                np.minimum(product + norm * radius, stretch * (self.reach**2 - nearest**2 / 2)) + room)


def spread_centres(x: np.ndarray, most: int) -> np.ndarray:
    """Indexes of rows that are far apart: each next one is the furthest from all before it."""
    chosen, apart = [0], np.linalg.norm(x - x[0], axis=1)
    while len(chosen) < most and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, np.linalg.norm(x - x[chosen[-1]], axis=1))
    return np.array(chosen)


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the centre nearest to each row, and the distance from it."""
    near = (x @ centres.T - np.einsum("ij,ij->i", centres, centres) / 2).argmax(axis=1)
    return near, np.linalg.norm(x - centres[near], axis=1)


class Node(NamedTuple):
    rows: np.ndarray
    centres: np.ndarray
    radius: np.ndarray
    parts: list


class CoverTree:
    """Tree over the rows of one task, searched for many anchors at once."""

    def __init__(self, space: Space, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        self.space, self.ids, self.labels, self.x = space, ids, labels, x
        self.root = self._grown(space.lift(x), np.arange(len(x)))

    def _grown(self, lifted: np.ndarray, rows: np.ndarray) -> Node:
        own = lifted[rows]
        chosen = spread_centres(own, PARTS) if len(rows) > LEAF else []
        if len(chosen) < 2:
            return Node(rows, own[:0], np.empty(0), [])
        centres = own[chosen]
        near, apart = nearest_centre(own, centres)
        held = [k for k in range(len(centres)) if (near == k).any()]
        return Node(rows, centres[held], np.array([apart[near == k].max() for k in held]),
                    [self._grown(lifted, rows[near == k]) for k in held])

    def best(self, q: np.ndarray, own: np.ndarray, labels: np.ndarray, windows: Windows, same: bool,
             top: int) -> tuple[np.ndarray, ...]:
        """The ``top`` best rows in each window, as indexes of anchor, window and row, and products.

        ``same`` says whether rows must have the anchor's label or another one.
        An anchor is no answer to itself.
        """
        kept = np.full((*windows.least.shape, top), -FAR, float)
        least = windows.least.astype(float)
        found = []
        order = count()
        queue = [(0.0, next(order), self.root, np.arange(len(q)), np.full(len(q), np.inf))]
        while queue:
            _, _, node, asking, greatest = heappop(queue)
            asking = asking[greatest >= least[asking].min(axis=1)]
            if not len(asking):
                continue
            if node.parts:
                low, high = self.space.products(q[asking], node.centres, node.radius)
                for k, part in enumerate(node.parts):
                    inside = ((high[:, k, None] >= least[asking]) & (low[:, k, None] <= windows.most[asking])).any(axis=1)
                    if inside.any():
                        heappush(queue, (-high[inside, k].max(), next(order), part, asking[inside], high[inside, k]))
                continue
            product = q[asking] @ self.x[node.rows].T
            right = (self.labels[node.rows] == labels[asking, None]) == same
            right &= self.ids[node.rows] != own[asking, None]
            product[~right] = -np.inf
            for w in range(least.shape[1]):
                a, r = np.nonzero((product >= least[asking, w, None]) & (product <= windows.most[asking, w, None]))
                if not len(a):
                    continue
                found.append((asking[a], np.full(len(a), w), node.rows[r], product[a, r]))
                hit = np.unique(a)
                inside = np.where(product[hit] <= windows.most[asking[hit], w, None], product[hit], -np.inf)
                both = np.concatenate((kept[asking[hit], w], inside), axis=1)
                kept[asking[hit], w] = -np.partition(-both, top - 1, axis=1)[:, :top]
                least[asking[hit], w] = np.maximum(least[asking[hit], w], kept[asking[hit], w].min(axis=1))
        if not found:
            return tuple(np.empty(0, np.int64) for _ in range(4))
        a, w, r, product = map(np.concatenate, zip(*found))
        order = np.lexsort((self.ids[r], -product, w, a))
        a, w, r, product = a[order], w[order], r[order], product[order]
        group = a * windows.least.shape[1] + w
        first = np.arange(len(a)) - np.searchsorted(group, group) < top
        return a[first], w[first], r[first], product[first].astype(np.int64)


def _numbers(column: pd.Series, kind=np.int64) -> np.ndarray:
    return np.stack(column).astype(kind)


class Index:
    """All rows in cells of near ones, spread over tasks.

    ``rows`` has vec_id, label and the vector ``x``, of one length and in whole
    numbers.  Centres come from a bounded sample, but cells and their radii cover
    every row.
    """

    def __init__(self, rows: DataFrame):
        sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
        size, reach = rows.agg(F.count(F.lit(1)), F.sqrt(F.max(F.aggregate(
            "x", F.lit(0.0), lambda total, v: total + v.cast("double") * v)))).first()
        self.space = space = Space(reach)
        x = _numbers(sample["x"], float)
        lifted = space.lift(x)
        self.sample = CoverTree(space, sample["vec_id"].to_numpy(), sample["label"].to_numpy(np.int64), x)
        self.centres = centres = lifted[spread_centres(lifted, min(CELLS, size // BLOCK + 1))]

        def celled(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                if len(part):
                    cell, apart = nearest_centre(space.lift(_numbers(part["x"], float)), centres)
                    yield part.assign(cell=cell.astype(np.int32), apart=apart)

        self.rows = cut_lineage(rows.mapInPandas(celled, "vec_id long, label long, x array<int>, cell int, apart double"))
        cells = self.rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("radius")).toPandas()
        self.cells = cells.sort_values("cell", ignore_index=True)

    def search(self, anchors: DataFrame, same: bool, top: int, between=None) -> DataFrame:
        """The ``top`` best rows for each anchor and window, as anchor_id, window, place, vec_id and score.

        ``anchors`` has vec_id, label and x.  ``between`` turns their column
        ``scores`` into windows; without it there is one window that holds everything.
        """
        space, sample = self.space, self.sample
        cell, radius = self.cells["cell"].to_numpy(), self.cells["radius"].to_numpy()
        centres, blocks = self.centres[cell], self.cells["n"].to_numpy() // BLOCK + 1
        first = np.cumsum(blocks) - blocks

        def asked(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                for begin in range(0, len(part), 1024):
                    a = part.iloc[begin:begin + 1024]
                    q = _numbers(a["x"], float)
                    windows = between(_numbers(a["scores"])) if between else Windows(
                        np.full((len(a), 1), -FAR), np.full((len(a), 1), FAR))
                    # Rows of the sample are rows too: the last of the best ones among them is a bar for all others.
                    at, w, _, score = sample.best(q, a["vec_id"].to_numpy(), a["label"].to_numpy(), windows, same, top)
                    least = windows.least.copy()
                    last = np.flatnonzero(np.bincount(at * least.shape[1] + w, minlength=least.size) == top)
                    ends = np.searchsorted(at * least.shape[1] + w, last, side="right") - 1
                    least.ravel()[last] = score[ends]
                    low, high = space.products(q, centres, radius)
                    inside = ((high[..., None] >= least[:, None]) & (low[..., None] <= windows.most[:, None])).any(axis=2)
                    yield pd.DataFrame({
                        "anchor_id": a["vec_id"], "label": a["label"], "x": a["x"], "least": list(least),
                        "most": list(windows.most),
                        "block": [np.concatenate([np.arange(first[c], first[c] + blocks[c]) for c in np.flatnonzero(i)]
                                                 or [np.empty(0, int)]) for i in inside]})

        def tree(block: pd.DataFrame):
            grown = CoverTree(space, block["vec_id"].to_numpy(np.int64), block["label"].to_numpy(np.int64),
                              _numbers(block["x"], float))

            def answer(a: pd.DataFrame) -> pd.DataFrame:
                ids = a["anchor_id"].to_numpy(np.int64)
                at, w, r, score = grown.best(_numbers(a["x"], float), ids, a["label"].to_numpy(np.int64),
                                             Windows(_numbers(a["least"]), _numbers(a["most"])), same, top)
                return pd.DataFrame({"anchor_id": ids[at], "window": w, "vec_id": grown.ids[r], "score": score})
            return answer

        copies = anchors.count() // ANCHORS + 1
        own = F.create_map(*[F.lit(int(v)) for pair in zip(cell, first) for v in pair])
        many = F.create_map(*[F.lit(int(v)) for pair in zip(cell, blocks) for v in pair])
        staying = self.rows.select("vec_id", "label", "x", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"), (
            own[F.col("cell")] + F.pmod(F.xxhash64("vec_id"), many[F.col("cell")])).alias("block"))
        asking = anchors.mapInPandas(asked, (
            "anchor_id long, label long, x array<int>, least array<long>, most array<long>, block array<long>")).withColumn(
            "copy", F.pmod(F.xxhash64("anchor_id"), F.lit(copies)).cast("int")).withColumn("block", F.explode("block"))
        place = (F.col("block") * copies + F.col("copy")).alias("place")
        found = meet(staying.select("vec_id", "label", "x", place),
                     asking.select("anchor_id", "label", "x", "least", "most", place), "place", tree,
                     "anchor_id long, window int, vec_id long, score long")
        best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that are a little less close.

    ``rows`` needs vec_id, label (a whole number) and ``x``, an array of whole
    numbers for which ``vectors.fits`` held; other columns are ignored.
    ``is_anchor`` says which of them are anchors.  An anchor's positives are the
    best other rows of its label.  Negatives have a score within ``percent`` of the
    positive's.  Returns anchor_id, positive_id, rank (of the negative, from 1),
    negative_id, positive_score and negative_score.  Ties go to the smaller vec_id.

    Rows with a null in any of the three columns, and vectors of another length
    than most, take no part.  Rows that repeat a vec_id count as one, with the
    smallest label and vector.  Anchors without positives, and positives without
    negatives in their window, give no rows.
    """
    given = rows.where("vec_id is not null and label is not null and x is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "x",
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    usual = given.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if usual is None:
        return rows.sparkSession.createDataFrame([], names)
    own = cut_lineage(given.where(F.size("x") == usual["dims"]).groupBy("vec_id").agg(
        F.min(F.struct("label", "x")).alias("row"), F.max("anchor").alias("anchor")).select("vec_id", "row.*", "anchor"))
    index = Index(own.select("vec_id", "label", "x"))
    anchors = own.where("anchor").select("vec_id", "label", "x")
    close = cut_lineage(index.search(anchors, True, positives).select(
        "anchor_id", F.col("place").alias("positive"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")))

    def between(scores: np.ndarray) -> Windows:
        least, most = -(-percent[0] * scores // 100), percent[1] * scores // 100
        return Windows(np.where(scores == -FAR, FAR, least), np.where(scores == -FAR, -FAR, most))

    # Anchors with fewer positives have windows that hold nothing in their place.
    scores = close.groupBy("anchor_id").pivot("positive", list(range(1, positives + 1))).agg(
        F.first("positive_score")).select("anchor_id", F.array(*[
            F.coalesce(F.col(f"`{k}`"), F.lit(-FAR)) for k in range(1, positives + 1)]).alias("scores"))
    asking = anchors.join(scores, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = index.search(asking, False, negatives, between).withColumn("positive", F.col("window") + 1)
    return found.join(close, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
