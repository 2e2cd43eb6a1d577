"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

Vectors lie in lists around centres fitted to a sample.  The number of lists follows
the number of vectors, and centres have two levels: a vector first finds the nearest
group of lists, then the nearest list of that group.  A query is compared with the
lists whose centres are nearest to it.  It is sent once to each group that has any of
them, and groups of many vectors are shared out over tasks.

Within a list the vectors are rotated at random and read in blocks of columns.
After each, a candidate is abandoned if one among the best would very likely have a
larger product by now.  The best
of the sample's vectors in those lists are the first bar to reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracescope.llm.meeting import meet
from tracescope.session import cut_lineage

#: Vectors that the index is fitted to at most; vectors of a list on average, and lists at most.
SAMPLE, LIST, LISTS = 20_000, 64, 4096
#: Share of lists that a query probes.
PROBED = 0.7
#: Vectors of a group that stay in one task on average, and queries for each copy of the vectors.
BLOCK, QUERIES = 8192, 100_000
#: Vectors of the sample that reach a query's bar besides as many as are wanted, in case some are abandoned.
SPARE = 5
#: Dimensions read at a time, and standard deviations by which a candidate must fall short.
COLUMNS, SHORT = 16, 3.0
#: Share of candidates left from which on each is compared by itself.
FEW = 0.02


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, of which one at least is not zero."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                      & F.exists(vector, lambda v: v != 0), F.lit(False))


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(float)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def k_means(x: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres of the directions ``x`` and the centre nearest to each, the same for the same ``x``."""
    centres = x[np.random.default_rng(3).choice(len(x), min(many, len(x)), replace=False)]
    for _ in range(10):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres = np.where(sums.any(axis=1, keepdims=True), _unit(sums), centres)
    return centres, (x @ centres.T).argmax(axis=1)


class Centres(NamedTuple):
    groups: np.ndarray
    lists: np.ndarray
    #: Group of each list; the lists of a group follow each other.
    group: np.ndarray

    def of(self, x: np.ndarray) -> np.ndarray:
        """List of each vector: the nearest one of the nearest group."""
        out = np.zeros(len(x), np.int64)
        nearest = (x @ self.groups.T).argmax(axis=1)
        for g in np.unique(nearest):
            own = np.flatnonzero(self.group == g)
            out[nearest == g] = own[(x[nearest == g] @ self.lists[own].T).argmax(axis=1)]
        return out


def fit_centres(sample: np.ndarray, lists: int) -> Centres:
    """About so many lists, in about as many groups as a group has lists."""
    x = _unit(sample)
    groups, nearest = k_means(x, ceil(lists**0.5))
    held = np.unique(nearest)
    parts = [k_means(x[nearest == g], max(1, round(lists * (nearest == g).mean())))[0] for g in held]
    return Centres(groups[held], np.concatenate(parts), np.repeat(np.arange(len(held)), [len(p) for p in parts]))


@cache
def rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(9).normal(size=(dims, dims)))[0]


def nearest_in_list(q: np.ndarray, own: np.ndarray, bar: np.ndarray, x: np.ndarray, ids: np.ndarray,
                    top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``top`` candidates ``x`` for each query ``q`` as indexes of both and exact products.

    Products below a query's ``bar`` are of no use.  In rotated vectors a product
    grows about evenly from column to column, with a known spread.  So a candidate
    whose part so far is too small for the bar is abandoned.
    """
    dims = q.shape[1]
    rq, rx = q @ rotation(dims), x @ rotation(dims)
    norms = np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(x, axis=1)
    product, alive = np.zeros(norms.shape), own[:, None] != ids
    for begin in range(0, dims, COLUMNS):
        end = min(begin + COLUMNS, dims)
        product += rq[:, begin:end] @ rx[:, begin:end].T
        read = end / dims
        alive &= product >= bar[:, None] * read - norms * (SHORT * (read * (1 - read) / dims)**0.5 + 1e-9)
        if alive.mean() < FEW:
            break
    qi, xi = np.nonzero(alive)
    exact = np.einsum("id,id->i", q[qi], x[xi])
    order = np.lexsort((ids[xi], -exact, qi))
    qi, xi, exact = qi[order], xi[order], exact[order]
    place = np.arange(len(qi)) - np.searchsorted(qi, qi)
    return qi[place < top], xi[place < top], exact[place < top]


def nearest_neighbours(vectors: DataFrame, is_query: Column, top: int = 20, probed: float = PROBED) -> DataFrame:
    """The ``top`` nearest other vectors of each query, as query_id, rank, vec_id and score.

    ``vectors`` needs vec_id and embedding; ``is_query`` says which of them are
    queries.  Nearest is the largest inner product, ties go to the smaller vec_id.
    Rows without vec_id, unusable vectors and those of another length than most
    take no part.  Rows that repeat a vec_id count as one, with the smallest
    vector.  A query finds fewer than ``top`` only if there are no more.
    """
    kind = dict(vectors.dtypes)["embedding"]
    kind = kind if kind == "array<float>" else "array<double>"
    given = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                            F.col("embedding").cast(kind).alias("vector"), is_query.alias("query"))
             .where(F.col("vec_id").isNotNull() & usable(F.col("vector"))))
    usual = given.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = cut_lineage(given.where(F.size("vector") == usual["dims"]).groupBy("vec_id").agg(
        F.min("vector").alias("vector"), F.max("query").alias("query")))
    size, queries = rows.agg(F.count(F.lit(1)), F.count_if("query")).first()
    fitted = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").toPandas()
    sample, sampled = _stacked(fitted["vector"]), fitted["vec_id"].to_numpy()
    centres = fit_centres(sample, min(LISTS, size // LIST + 1))
    # Vectors of the sample in each list: a query goes on until it has met enough candidates.
    listed = centres.of(sample)
    least = np.bincount(listed, minlength=len(centres.lists))
    probes = ceil(len(least) * probed)

    def placed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield part.assign(list=centres.of(_stacked(part["vector"])).astype(np.int32))

    def asked(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for begin in range(0, len(part), 512):
                a = part.iloc[begin:begin + 512]
                q = _stacked(a["vector"])
                order = np.argsort(-(q @ centres.lists.T), axis=1, kind="stable")
                enough = np.maximum((np.cumsum(least[order], axis=1) <= top + SPARE).sum(axis=1) + 1, probes)
                # The bar comes from vectors that the query will meet, so it finds as many as wanted.
                met = np.zeros(order.shape, bool)
                np.put_along_axis(met, order, np.arange(order.shape[1]) < enough[:, None], axis=1)
                product = np.where(met[:, listed] & (a["vec_id"].to_numpy()[:, None] != sampled), q @ sample.T, -np.inf)
                last = top + SPARE
                bar = (np.maximum(np.partition(product, -last, axis=1)[:, -last], -np.finfo(float).max)
                       if len(sample) >= last else np.full(len(a), -np.finfo(float).max))
                for i, (lists, n) in enumerate(zip(order, enough)):
                    chosen = np.sort(lists[:n])
                    groups, first = np.unique(centres.group[chosen], return_index=True)
                    yield pd.DataFrame({"vec_id": a["vec_id"].iloc[i], "vector": [a["vector"].iloc[i]] * len(groups),
                                        "bar": bar[i], "group": groups.astype(np.int32),
                                        "lists": np.split(chosen.astype(np.int32), first[1:])})

    def lists_of(block: pd.DataFrame):
        by_list = {k: (ids.to_numpy(np.int64), _stacked(x)) for k, ids, x in (
            (k, rows["vec_id"], rows["vector"]) for k, rows in block.groupby("list"))}

        def answer(a: pd.DataFrame) -> pd.DataFrame:
            q, own, bar = _stacked(a["vector"]), a["vec_id"].to_numpy(np.int64), a["bar"].to_numpy()
            asking = np.repeat(np.arange(len(a)), a["lists"].str.len())
            wanted = np.concatenate(a["lists"].to_numpy())
            found = []
            for k, (ids, x) in by_list.items():
                here = asking[wanted == k]
                if len(here):
                    qi, xi, score = nearest_in_list(q[here], own[here], bar[here], x, ids, top)
                    found.append(pd.DataFrame({"query_id": own[here][qi], "vec_id": ids[xi], "score": score}))
            return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
                {"query_id": int, "vec_id": int})
        return answer

    vectors = rows.select("vec_id", "vector").mapInPandas(placed, f"vec_id long, vector {kind}, list int")
    vectors = cut_lineage(vectors.withColumn("group", F.get(F.lit(centres.group.tolist()), F.col("list")).cast("int")))
    blocks = np.ones(len(centres.groups), int)
    for r in vectors.groupBy("group").count().collect():
        blocks[r["group"]] = r["count"] // BLOCK + 1
    copies = queries // QUERIES + 1
    many = F.get(F.lit(blocks.tolist()), F.col("group"))
    # A place is a block of a group, and one of the copies that share the queries.
    place = ((F.get(F.lit((np.cumsum(blocks) - blocks).tolist()), F.col("group")) + F.col("block")) * copies + F.col("copy")).alias("place")
    staying = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), many)).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    asking = rows.where("query").select("vec_id", "vector").mapInPandas(
        asked, f"vec_id long, vector {kind}, bar double, group int, lists array<int>").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), many.cast("long") - 1))).withColumn(
        "copy", F.pmod(F.xxhash64("vec_id"), F.lit(copies)))
    found = meet(staying.select("vec_id", "vector", "list", place), asking.select("vec_id", "vector", "bar", "lists", place),
                 "place", lists_of, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")
