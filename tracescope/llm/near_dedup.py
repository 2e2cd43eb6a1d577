"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact verification.

Documents are linked when their sets of word shingles overlap by a given
percentage.  Equal sets are folded into one node first, so exact copies cost
one row per task.  The other links are found in three steps:

1. Banding: nodes that agree on all hashes of a band share a bucket.
2. Sequential Bayesian verification: within a bucket, signatures are compared
   batch by batch, and a pair is dropped as soon as the posterior probability
   of its being similar enough falls below the chosen miss probability.
3. Exact verification: nodes with a surviving partner meet again with their full
   shingle sets.

Pairs are compared inside tasks and never written out: a bucket yields at most
one link for each of its nodes, enough to connect what belongs together.  A
bucket of very many nodes is cut into parts, and each two parts meet in a block of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracescope.llm.components import connected_components
from tracescope.llm.shingles import WordHashes, shingle_set
from tracescope.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
BANDS = 20
BAND_HASHES = 5
#: Hashes compared at a time.
BATCH = 20
#: Accepted probability of dropping a pair that is similar enough.
MISS = 1e-6
#: Nodes in a part of a bucket, on average, and shingles compared at a time.
PART, COLUMNS = 1024, 4096

_random = np.random.default_rng(11)
_TIMES = _random.integers(0, 2**63, BANDS * BAND_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _random.integers(0, 2**63, BANDS * BAND_HASHES, dtype=np.uint64)
_BAND = _random.integers(0, 2**63, BAND_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a non-empty set."""
    low = np.full(len(_TIMES), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at:at + 2048, None] * _TIMES + _PLUS
        np.minimum(low, part.min(axis=0), out=low)
    return low


def signature(low: np.ndarray) -> bytes:
    """The low byte of each minimum; the high bits of minima over many shingles are all 0."""
    return (low & np.uint64(255)).astype(np.uint8).tobytes()


def _set_key(s: np.ndarray) -> bytes:
    """128 bits that stand for the whole set."""
    with np.errstate(over="ignore"):
        return (np.add.reduce(s).tobytes()
                + np.bitwise_xor.reduce((s ^ (s >> np.uint64(29))) * _TIMES[0]).tobytes())


def _sketches(size: int):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for part in parts:
            rows = []
            for text in part["text"]:
                s = shingle_set(text, size, known)
                if not len(s):
                    rows.append((0, None, None, None))
                    continue
                low = minhashes(s)
                bands = (low.reshape(BANDS, BAND_HASHES) * _BAND).sum(axis=1, dtype=np.uint64)
                bands = (bands ^ (bands >> np.uint64(31))) + np.arange(BANDS, dtype=np.uint64)
                rows.append((len(s), _set_key(s), bands.view(np.int64), signature(low)))
            yield pd.DataFrame({"doc_id": part["doc_id"], "row_key": part["row_key"]}).join(pd.DataFrame(
                rows, columns=["n_shingles", "node", "bands", "signature"], index=part.index))
    return run


def _sets(size: int):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for part in parts:
            for at in range(0, len(part), 500):
                piece = part.iloc[at:at + 500]
                sets = [shingle_set(t, size, known) for t in piece["text"]]
                same = [bool(len(s)) and _set_key(s) == node for s, node in zip(sets, piece["node"])]
                yield pd.DataFrame({"node": piece["node"], "shingles": [s.view(np.int64) for s in sets]})[same]
    return run


def least_matches(compared: int, percent: int, miss: float) -> int:
    """Matches out of ``compared`` signature bytes below which a pair is given up.

    With a uniform prior, the posterior probability that the rate of agreement
    is at least r after m matches of n is that of at most m successes in n + 1
    trials of rate r.  Different hashes agree in their byte once in 256 times.
    """
    rate = percent / 100 + (1 - percent / 100) / 256
    below = 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * rate**m * (1 - rate) ** (compared + 1 - m)
        if below >= miss:
            return m
    return compared


def _whole_blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by block, dealt anew so that no block is divided."""
    rest = None
    for part in parts:
        part = part if rest is None else pd.concat((rest, part), ignore_index=True)
        cut = int((part["block"] != part["block"].iloc[-1]).sum()) if len(part) else 0
        if cut:
            yield part.iloc[:cut].reset_index(drop=True)
        rest = part.iloc[cut:]
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)


def _with_partner(percent: int, miss: float):
    """Keeps the nodes of each block that may be similar enough to another.

    A pair that shares several bands counts only in the first of them.
    """
    stops = [(n, least_matches(n, percent, miss)) for n in range(BATCH, BANDS * BAND_HASHES + 1, BATCH)]

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _whole_blocks(parts):
            signature = np.frombuffer(b"".join(part["signature"]), np.uint8).reshape(len(part), -1)
            bands, band = np.stack(part["bands"]), part["band"].to_numpy()
            n = part["n_shingles"].to_numpy()
            _, first, size = np.unique(part["block"], return_index=True, return_counts=True)
            order = np.argsort(first)
            left = np.repeat(first[order] + size[order], size[order]) - np.arange(len(part))
            found = np.zeros(len(part), bool)
            for ahead in range(1, size.max()):
                a = np.flatnonzero(left > ahead)
                b = a + ahead
                near = 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])
                a, b = a[near], b[near]
                matches = np.zeros(len(a), int)
                for end, least in stops:
                    matches += (signature[a, end - BATCH:end] == signature[b, end - BATCH:end]).sum(axis=1)
                    alive = matches >= least
                    a, b, matches = a[alive], b[alive], matches[alive]
                here = (bands[a] == bands[b]).argmax(axis=1) == band[a]
                found[a[here]] = found[b[here]] = True
            yield part.loc[found, ["block", "node"]]
    return run


def _links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is connected to by links, itself included."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, which = owner[count[which] > 1], which[count[which] > 1]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], np.unique(which[order], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    edges = np.searchsorted(which, np.arange(0, which.max(initial=-1) + 1 + COLUMNS, COLUMNS))
    for k, (begin, end) in enumerate(zip(edges, edges[1:])):
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[begin:end], which[begin:end] - k * COLUMNS] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (size[:, None] + size - common)
    np.fill_diagonal(linked, True)
    root = np.arange(len(sets))
    while True:
        least = np.where(linked, root, len(sets)).min(axis=1)
        if (least == root).all():
            return root
        root = least


def _verified(percent: int):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _whole_blocks(parts):
            out = []
            for at in part.groupby("block").indices.values():
                nodes = part["node"].to_numpy()[at]
                root = _links(list(part["shingles"].to_numpy()[at]), percent)
                out += [(nodes[r], nodes[i]) for i, r in enumerate(root) if r != i]
            yield pd.DataFrame(out, columns=["a", "b"])
    return run


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block")


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT, size: int = SHINGLE_WORDS,
                    miss: float = MISS) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row
    per input row: doc_id, n_shingles, component_id (smallest doc_id that can be
    reached over links) and kept (whether that is the document itself).  Null,
    empty and blank texts have no shingles and stand alone.  Repeated rows share
    a doc_id and so are all kept or all dropped; a row without doc_id is kept
    only if nothing with a doc_id is linked to it.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row_key"))
    sketched = cut_lineage(keyed.mapInPandas(_sketches(size), (
        "doc_id long, row_key long, n_shingles long, node binary, bands array<long>, signature binary")))
    worded = sketched.where("n_shingles > 0")
    # Bands and signature follow from the set, so those of any row will do.
    nodes = cut_lineage(worded.groupBy("node").agg(
        F.min("n_shingles").alias("n_shingles"), F.min("doc_id").alias("first_doc"), F.min("row_key").alias("row_key"),
        F.any_value("bands").alias("bands"), F.any_value("signature").alias("signature")))

    members = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    crowded = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / PART).alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    met = members.join(crowded, "bucket").select("node", "band", "bucket", own.alias("own"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")).select(
        "node", "band", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    partnered = cut_lineage(_by_block(met.join(nodes.select("node", "n_shingles", "bands", "signature"), "node"))
                            .mapInPandas(_with_partner(percent, miss), "block long, node binary"))

    wanted = partnered.select("node").distinct().join(nodes.select("node", "row_key"), "node")
    sets = (keyed.select("row_key", "text").join(wanted, "row_key").select("node", "text")
            .mapInPandas(_sets(size), "node binary, shingles array<long>").dropDuplicates(["node"]))
    links = cut_lineage(_by_block(partnered.join(sets, "node")).mapInPandas(_verified(percent), "a binary, b binary"))

    firsts = nodes.select("node", "first_doc")
    rooted = firsts.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    firsts = rooted.join(least, "root").select("node", "component_id")
    out = sketched.select("doc_id", "n_shingles", "node").join(firsts, "node", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest doc_id.

    Rows without a doc_id stay, as nothing tells them apart; of rows that repeat
    a kept doc_id one stays.
    """
    kept = near_duplicates(docs, percent).where("kept").select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.select(docs.columns).unionByName(docs.where("doc_id is null"))
