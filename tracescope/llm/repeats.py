"""Passages that occur more than once anywhere in a corpus, found by prefix-free parsing.

A rolling hash chooses triggers, and each trigger closes a phrase.  Triggers
depend only on the text around them, so repeated passages are parsed alike
wherever they stand.  Every string of LENGTH bytes holds the trigger that
follows its start, and all strings that share a trigger hold the KEY bytes after
it.  The corpus is therefore compared in two steps:

1. The parse: triggers are matched by their KEY bytes, then by their phrase with
   as much text on either side as a string can reach.  Phrases that recur with
   all that text are repeated throughout.  This settles nearly everything.
2. The dictionary: of the other matched phrases, each distinct one is sent with
   its text to where all phrases with the same KEY bytes meet.  A suffix array
   brings the strings that start in them into order, and those with LENGTH bytes
   in common with a neighbour are repeated.

Phrases are matched by 64-bit hashes in buckets that each hold a small part of
all hashes.  A task sends one row for all copies that it sees itself, so a
passage with very many copies fills no bucket.  KEY bytes that stand in more than
CROWD different surroundings would fill one with texts; of these the strings are
sent by themselves, as hashes, each to a bucket of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracescope.llm.shingles import mix

LENGTH = 200
#: Starts after which the next trigger is chosen, and bytes whose hash chooses it.
REACH, SEED = 120, 8
KEY = LENGTH - REACH + 1
#: Bytes parsed at a time, and bytes of text for each bucket.
PIECE, BUCKET = 2**18, 2**20
#: Entries that a task gathers before it sends them, and surroundings of KEY bytes that are compared as texts.
GATHERED, CROWD = 2**20, 4096

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.full(PIECE + 2 * LENGTH, _BASE, _U))
_INVERSES = np.multiply.accumulate(np.full(PIECE + 2 * LENGTH, pow(_BASE, -1, 2**64), _U))
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=_U)

ENTRY = "bucket int, key binary, context binary, row binary, at binary, kind binary"
#: An entry seen once by its task; one that stands for several; one known to be repeated.
ONE, SEVERAL, SETTLED = 0, 1, 2
#: A repeated phrase; one that also has to be spelled out; one only partly matched.
REPEATED, SHOWN, OPEN = 0, 1, 2


def _sums(x: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, _U), np.cumsum(_BYTES[x] * _POWERS[:len(x)])))


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _INVERSES[start] + (end - start).astype(_U))


def _triggers(sums: np.ndarray) -> np.ndarray:
    """For each start of a string, the position of the smallest hash of the next REACH, the first if equal."""
    at = np.arange(len(sums) - SEED)
    low = (_hashes(sums, at, at + SEED) >> _U(32) << _U(32)) | at.astype(_U)
    width = 1
    while 2 * width <= REACH:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < REACH:
        low = np.minimum(low[:width - REACH], low[REACH - width:])
    return (low[:len(sums) - LENGTH] & _U(2**32 - 1)).astype(np.int64)


def _parse(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Hash of each trigger's KEY bytes, hash of its surroundings, first start, and number of further starts."""
    x = np.frombuffer(text, np.uint8)
    # The last string's trigger may stand up to REACH - 1 bytes after its start.
    for begin in range(0, len(x) - KEY + 1 if len(x) >= LENGTH else 0, PIECE):
        base = max(0, begin - REACH + 1)
        sums = _sums(x[base:begin + PIECE + LENGTH])
        n = len(sums) - 1
        trigger = _triggers(sums)
        first = np.flatnonzero(np.diff(trigger, prepend=-1))
        last = np.append(first[1:], len(trigger)) - 1
        at = trigger[first]
        own = (at + base >= begin) & (at + base < begin + PIECE)
        first, last, at = first[own], last[own], at[own]
        left, right = np.maximum(at - REACH + 1, 0), np.minimum(at + LENGTH, n)
        context = mix(_hashes(sums, left, right) + (at - left).astype(_U))
        yield _hashes(sums, at, at + KEY), context, first + base, last - first


def _sent(found: list[tuple[np.ndarray, ...]], buckets: int) -> pd.DataFrame:
    """Entries by bucket; of those with equal surroundings one stands for all."""
    key, context, row, at = map(np.concatenate, zip(*found))
    if np.array_equal(key, context):
        context = key
    _, first, count = np.unique(context, return_index=True, return_counts=True)
    kind = np.full(len(key), SETTLED, np.uint8)
    kind[first] = np.where(count > 1, SEVERAL, ONE)
    spread = np.where(kind == SETTLED, mix(row.view(_U) + at.view(_U)), key)
    bucket = (spread >> _U(11)) % _U(buckets)
    order = np.argsort(bucket, kind="stable")
    there, begin = np.unique(bucket[order], return_index=True)
    # Strings have no surroundings besides themselves, so these aren't sent.
    context = context[:0] if context is key else context[order]
    parts = [np.split(c[order], begin[1:]) for c in (key, row, at, kind)]
    parts.insert(1, np.split(context, begin[1:]))
    return pd.DataFrame({"bucket": there.astype(np.int32)} | {
        name: [p.tobytes() for p in part] for name, part in zip(("key", "context", "row", "at", "kind"), parts)})


def _gathered(entries, buckets: int):
    """Turns ``entries`` of one batch of documents into a function for mapInPandas."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for part in parts:
            for e in entries(part):
                found.append(e)
                size += len(e[0])
                if size >= GATHERED:
                    yield _sent(found, buckets)
                    found, size = [], 0
        if size:
            yield _sent(found, buckets)
    return run


def _phrases(part: pd.DataFrame) -> Iterator[tuple[np.ndarray, ...]]:
    for row, text in zip(part["row"], part["bytes"]):
        for key, context, first, more in _parse(text):
            yield key, context, np.full(len(key), row, np.int64), first * 128 + more


def _strings(part: pd.DataFrame) -> Iterator[tuple[np.ndarray, ...]]:
    """Every string that starts in a phrase to be spelled out."""
    for row, text, spans in zip(part["row"], part["bytes"], part["shown"]):
        x, spans = np.frombuffer(text, np.uint8), np.sort(np.asarray(spans, np.int64))
        first, more = spans >> 7, spans & 127
        piece = first // PIECE
        for p in np.unique(piece):
            f, m = first[piece == p] - p * PIECE, more[piece == p]
            sums = _sums(x[p * PIECE:(p + 1) * PIECE + 2 * LENGTH])
            start = np.repeat(f - np.cumsum(m + 1) + m + 1, m + 1) + np.arange((m + 1).sum())
            key = _hashes(sums, start, start + LENGTH)
            yield key, key, np.full(len(key), row, np.int64), (start + p * PIECE) * 128


def _matched(part: pd.DataFrame) -> pd.DataFrame:
    """Entries of one bucket whose key occurs more than once, what is known of their phrases, and their key if CROWD allows."""
    key, context, row, at, kind = (np.frombuffer(b"".join(part[c]), t) for c, t in (
        ("key", _U), ("context", _U), ("row", np.int64), ("at", np.int64), ("kind", np.uint8)))
    context = context if len(context) else key
    settled = kind == SETTLED
    k, c, several = key[~settled], context[~settled], (kind[~settled] == SEVERAL).astype(int) + 1
    contexts, first, which = np.unique(c, return_index=True, return_inverse=True)
    copies = np.bincount(which, several, len(contexts))
    _, group = np.unique(k[first], return_inverse=True)
    met = np.bincount(group)[group]
    shared = met > 1
    state = np.where(copies > 1, REPEATED, np.where(shared, OPEN, -1))[which]
    state[first[shared & (copies > 1)]] = SHOWN
    hit = state >= 0
    near = pd.array(k[hit].view(np.int64), "Int64")
    near[(met > CROWD)[which][hit]] = pd.NA
    return pd.DataFrame({"row": np.concatenate((row[settled], row[~settled][hit])),
                         "at": np.concatenate((at[settled], at[~settled][hit])),
                         "state": np.concatenate((np.zeros(settled.sum(), int), state[hit])).astype(np.int32),
                         "key": pd.concat([pd.Series([pd.NA] * int(settled.sum()), dtype="Int64"), pd.Series(near)],
                                          ignore_index=True)})


def _match(entries: DataFrame) -> DataFrame:
    return entries.groupBy("bucket").applyInPandas(_matched, "row long, at long, state int, key long")


def _texts(buckets: int):
    """Text of each phrase whose surroundings are few, by the bucket of its KEY bytes."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows, spans, keys, found = [], [], [], []
            for row, text, at, near in zip(part["row"], part["bytes"], part["texts"], part["keys"]):
                ends = (at >> 7) + (at & 127) + LENGTH
                found += [text[a:b] for a, b in zip((at >> 7).tolist(), ends.tolist())]
                rows.append(np.full(len(at), row))
                spans.append(at)
                keys.append(near)
            if found:
                bucket = (np.concatenate(keys).view(_U) >> _U(11)) % _U(buckets)
                yield pd.DataFrame({"bucket": bucket.astype(np.int32), "row": np.concatenate(rows),
                                    "at": np.concatenate(spans), "text": found})
    return run


def suffix_order(x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of the LENGTH bytes that follow each, and whether these equal the ones before in that order.

    Ranks of short strings are joined to ranks of strings twice as long, until
    two overlapping ones cover LENGTH bytes.
    """
    rank, width = x.astype(np.int64), 1
    while 2 * width <= LENGTH:
        joined = rank[:-width] * (int(rank.max()) + 1) + rank[width:]
        rank, width = np.unique(joined, return_inverse=True)[1], 2 * width
    joined = rank[starts] * (int(rank.max()) + 1) + rank[starts + LENGTH - width]
    order = np.argsort(joined, kind="stable")
    return order, np.diff(joined[order], prepend=-1) == 0


def _ordered(part: pd.DataFrame) -> pd.DataFrame:
    """Runs of starts of repeated strings in the phrases of one bucket."""
    size = part["text"].str.len().to_numpy()
    begin, many = np.cumsum(size) - size, size - LENGTH + 1
    phrase = np.repeat(np.arange(len(part)), many)
    place = np.arange(len(phrase)) - np.repeat(np.cumsum(many) - many, many)
    order, same = suffix_order(np.frombuffer(b"".join(part["text"]), np.uint8), begin[phrase] + place)
    repeated = np.zeros(len(order), bool)
    repeated[order] = same | np.append(same[1:], False)
    phrase, place = phrase[repeated], place[repeated]
    new = (np.diff(phrase, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 1)
    first = np.flatnonzero(new)
    more = np.diff(np.append(first, len(place))) - 1
    return pd.DataFrame({"row": part["row"].to_numpy()[phrase[first]],
                         "at": ((part["at"].to_numpy()[phrase[first]] >> 7) + place[first]) * 128 + more})


def _cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        out = []
        for text, *found in zip(part["bytes"], part["repeated"], part["strings"]):
            spans = np.concatenate([np.asarray(f if f is not None else [], np.int64) for f in found])
            if not len(spans):
                out.append((len(text), [], text))
                continue
            spans = np.sort(spans)
            start, end = spans >> 7, np.maximum.accumulate((spans >> 7) + (spans & 127) + LENGTH)
            gap = np.flatnonzero(start[1:] > end[:-1]) + 1
            start, end = start[np.append(0, gap)], end[np.append(gap - 1, len(end) - 1)]
            kept = b"".join(text[a:b] for a, b in zip(np.append(0, end), np.append(start, len(text))))
            out.append((len(text), [{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist())], kept))
        yield pd.DataFrame({"doc_id": part["doc_id"]}).join(
            pd.DataFrame(out, columns=["n_bytes", "removed", "kept"], index=part.index))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of strings of LENGTH bytes that also start anywhere else.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row
    per input row: doc_id, n_bytes of the UTF-8 text, the ``removed`` spans
    (start, end) and the ``kept`` bytes, which may begin or end inside a
    character.  Matches do not cross documents, may overlap, and are judged on
    the input, so every copy of a passage goes.  Null texts are empty; rows that
    repeat each other are copies.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("bytes"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "bytes"))
    size = texts.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    buckets = size // BUCKET + 1
    parsed = _match(texts.select("row", "bytes").mapInPandas(_gathered(_phrases, buckets), ENTRY))
    seen, few = F.col("state") != REPEATED, F.col("key").isNotNull()
    parsed = parsed.groupBy("row").agg(
        F.collect_list(F.when(F.col("state") != OPEN, F.col("at"))).alias("repeated"),
        F.collect_list(F.when(seen & few, F.col("at"))).alias("texts"),
        F.collect_list(F.when(seen & few, F.col("key"))).alias("keys"),
        F.collect_list(F.when(seen & ~few, F.col("at"))).alias("shown"))
    # Rows that repeat each other have one set of marks, as their texts are equal.
    known = texts.join(parsed, "row", "left")
    # With the same columns as below, Spark shuffles the texts once for all joins.
    marked = ["doc_id", "row", "bytes", "repeated", "texts", "keys", "shown"]
    ordered = (known.where(F.size("texts") > 0).select(marked)
               .mapInPandas(_texts(buckets), "bucket int, row long, at long, text binary")
               .groupBy("bucket").applyInPandas(_ordered, "row long, at long"))
    crowded = _match(known.where(F.size("shown") > 0).select(marked).mapInPandas(_gathered(_strings, buckets), ENTRY))
    strings = ordered.unionByName(crowded.select("row", "at")).groupBy("row").agg(F.collect_set("at").alias("strings"))
    return known.join(strings, "row", "left").select("doc_id", "bytes", "repeated", "strings").mapInPandas(
        _cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
