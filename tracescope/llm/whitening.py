"""Whitening of embeddings with covariances found from variances alone.

The variance of the sum of two dimensions holds their covariance: var(a + b) is
var(a) + var(b) + 2 cov(a, b).  So one pass adds up the squares of every centred
dimension and of every sum of two, and differences of these totals give the whole
covariance matrix.  Components are whole numbers, centred on the whole number
next to their mean; what is left of the mean is taken off afterwards.  All totals
are therefore exact, in whatever order tasks deliver them.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracescope.llm.vectors import fits, whole
from tracescope.session import cut_lineage

#: Components kept, and share of the variance below which a component is nothing but rounding.
COMPONENTS, LEAST = 4, 1e-12
#: Tasks that add up the totals of all others.
MERGING = 16


class Whitening(NamedTuple):
    """What turns vectors of whole numbers into whitened components."""

    n: int
    centre: np.ndarray
    #: Sum of the fitted vectors after centring, from -n / 2 to n / 2 in each dimension.
    rest: np.ndarray
    #: One column for each component, divided by the component's standard deviation.
    turn: np.ndarray
    explained: list[float]

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre - self.rest / self.n) @ self.turn


def _squares(values: np.ndarray, largest: int) -> np.ndarray:
    """Column sums of squares as Python integers, added up in parts that fit 64 bits."""
    rows = max(1, 2**62 // max(1, largest)**2)
    total = np.zeros(values.shape[1], object)
    for at in range(0, len(values), rows):
        part = values[at:at + rows]
        total += np.einsum("ij,ij->j", part, part).astype(object)
    return total


def pair_squares(y: np.ndarray) -> np.ndarray:
    """Sums of (y_i + y_j)**2 over all rows, for i <= j in the order of ``np.triu_indices``."""
    largest = 2 * int(np.abs(y).max(initial=0))
    return np.concatenate([_squares(y[:, i:] + y[:, i:i + 1], largest) for i in range(y.shape[1])])


def covariance(totals: list[int], rest: np.ndarray, n: int) -> np.ndarray:
    """Covariance matrix from the sums of ``pair_squares``; every entry is rounded only once."""
    dims = len(rest)
    spread = np.zeros((dims, dims), object)
    for total, i, j in zip(totals, *np.triu_indices(dims)):
        # n squared times the variance of the sum of both.
        spread[i, j] = n * int(total) - (int(rest[i]) + int(rest[j]))**2
    # The sum of a dimension with itself has four times its variance.
    own = [spread[i, i] // 4 for i in range(dims)]
    out = np.zeros((dims, dims))
    for i in range(dims):
        out[i, i] = own[i] / n**2
        for j in range(i + 1, dims):
            out[i, j] = out[j, i] = (spread[i, j] - own[i] - own[j]) / (2 * n**2)
    return out


def _summed(vectors: DataFrame, totals_of, kind: str = "decimal(38, 0)") -> list:
    """Totals over all vectors of what ``totals_of`` adds up for some of them.

    Each task sends its totals as one row, and MERGING tasks add those up before
    the driver does, so what it receives depends on neither rows nor tasks.
    """
    def rows(total) -> Iterator[pd.DataFrame]:
        if np.ndim(total):
            yield pd.DataFrame({"totals": [total if kind == "double" else [Decimal(int(t)) for t in total]]})

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from rows(sum(totals_of(np.stack(part["x"]).astype(np.int64)) for part in parts if len(part)))

    def merged(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from rows(sum(np.array(total) for part in parts for total in part["totals"]))

    found = vectors.mapInPandas(run, f"totals array<{kind}>").repartition(MERGING).mapInPandas(
        merged, f"totals array<{kind}>").collect()
    return list(sum(np.array(r["totals"]) for r in found)) if found else []


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the distinct whole-number vectors ``x``, all of one length; None if there are none.

    Components are the unit eigenvectors of the covariance by falling eigenvalue.
    Those without variance are left out, as they can't be whitened.
    """
    sums = _summed(vectors, lambda x: np.append(len(x), x.sum(axis=0)).astype(object))
    if not sums:
        return None
    n, total = int(sums[0]), np.array([int(s) for s in sums[1:]], object)
    centre = (2 * total + n) // (2 * n)
    rest = total - n * centre
    centre = centre.astype(np.int64)
    spread = covariance(_summed(vectors, lambda x: pair_squares(x - centre)), rest, n)
    values, turn = np.linalg.eigh(spread)
    order = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > LEAST * np.trace(spread)]
    return Whitening(n, centre, rest.astype(np.int64), turn[:, order] / np.sqrt(values[order]),
                     (values[order] / np.trace(spread)).tolist())


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    k = whitening.turn.shape[1]

    def products(x: np.ndarray) -> np.ndarray:
        w = whitening.apply(x)
        return (w.T @ w).ravel()
    found = np.array(_summed(vectors, products, "double")).reshape(k, k) / whitening.n
    return float(np.abs(found - np.eye(k)).max())


def whiten(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The whitened components of each row's vector, one row for each, numbered from 1.

    ``rows`` needs vec_id and ``vector``; other columns are ignored.  Returns
    vec_id, component, n (distinct vectors fitted to), deviation (sum of the
    squares of n * x - S, where S is the sum of the fitted vectors), whitened,
    explained (the component's share of the variance) and identity_error (how far
    the covariance of whitened vectors is from the identity).

    Vectors that are null, empty, of another length than most, or hold null,
    non-finite or very large components (``vectors.LARGEST``) take no part.
    Equal vectors are fitted to once, and every row that has one is returned.
    Vectors that are all alike have no components, so the result is empty.
    """
    given = rows.select("vec_id", F.col(vector).alias("_vector")).where(fits(F.col("_vector"))).select(
        "vec_id", whole(F.col("_vector")).alias("x"))
    distinct = cut_lineage(given.select("x").distinct())
    usual = distinct.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = usual["dims"] if usual else 0
    fitted = distinct.where(F.size("x") == dims)
    whitening = fit(fitted, components)
    names = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    if whitening is None or not whitening.explained:
        return rows.sparkSession.createDataFrame([], (
            "vec_id long, component int, n long, deviation decimal(38, 0), whitened double, explained double, "
            "identity_error double")).select(*names)
    n, centre, rest = whitening.n, whitening.centre, whitening.rest
    furthest = sum(abs(int(r)) for r in rest)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                x = np.stack(part["x"]).astype(np.int64)
                y = x - centre
                if int(np.abs(y).max()) * furthest >= 2**62:
                    y = y.astype(object)
                yield pd.DataFrame({"vec_id": part["vec_id"], "squares": (y * y).sum(axis=1).astype(np.int64),
                                    "crossed": [Decimal(int(c)) for c in y @ rest],
                                    "whitened": list(whitening.apply(x))})

    # (n * y - rest)**2 added up over dimensions, where the last term is the same for all rows.
    exact = F.lit(Decimal(n))
    deviation = exact * (exact * F.col("squares") - 2 * F.col("crossed")) + F.lit(Decimal(sum(int(r)**2 for r in rest)))
    explained = F.array(*[F.lit(e) for e in whitening.explained])
    turned = given.where(F.size("x") == dims).select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInPandas(
        run, "vec_id long, squares long, crossed decimal(38, 0), whitened array<double>")
    return turned.select("vec_id", deviation.cast("decimal(38, 0)").alias("deviation"),
                         F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(fitted, whitening)).alias("identity_error"))
