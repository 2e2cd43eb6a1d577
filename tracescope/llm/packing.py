"""Pack documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into pieces.  The pieces are
dealt at random into groups of bounded size, and each group is packed by itself,
longest piece first.  A piece goes into the open sequence that it fills best.  If
it fits none, a new one is opened, of the length that costs least for what it can
be expected to hold.  In the end each sequence shrinks to the shortest permitted
length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Permitted lengths in characters; each piece takes one more for the mark that ends it.
LENGTHS = (2048, 4096, 8192, 16384, 32768)
#: Length at which attention costs as much as everything else that a model does for a character.
ATTENTION = 65536
#: Documents packed together, and their characters, on average at most.
GROUP, CHARACTERS = 4096, 2**24

SEQUENCE = "length int, used int, pieces array<struct<doc_id: long, start: long, text: string>>"


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> list[tuple[int, list[int]]]:
    """Sequences as (length, indexes of their pieces) for pieces no larger than the longest length."""
    order = np.argsort(-sizes, kind="stable")
    rising = sizes[order][::-1]
    total = np.append(0, np.cumsum(rising))
    room: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    for done, i in enumerate(order):
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            def cost(length: int) -> float:
                # What is left of the sequence can hold the shorter pieces still to come.
                later = total[min(bisect_right(rising, length - size), len(rising) - done - 1)]
                return length * (1 + length / ATTENTION) / (size + min(length - size, later))
            free, b = min((n for n in lengths if n >= size), key=cost), len(bins)
            bins.append([])
        bins[b].append(int(i))
        if free > size:
            insort(room, (free - size, b))
    return [(min(n for n in lengths if n >= sizes[b].sum()), b) for b in bins]


def pack(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Sequences (length, used, pieces) that hold every character of every document once.

    ``docs`` needs doc_id and text; other columns are ignored.  A piece has the
    doc_id, the place in the document where it starts, and its text.  Null and
    empty texts are in no sequence.  Repeated rows are packed as often as they occur.
    """
    longest = max(lengths) - 1
    text = F.col("text")
    many, characters = docs.agg(F.count(F.lit(1)), F.sum(F.length(text))).first()
    groups = max(many // GROUP, (characters or 0) // CHARACTERS) + 1
    pieces = docs.where(F.length(text) > 0).select("doc_id", "text", F.explode(
        F.sequence(F.lit(0), F.length(text) - 1, F.lit(longest))).alias("start")).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("start").cast("long").alias("start"),
        F.substring(text, F.col("start") + 1, F.lit(longest)).alias("text"))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "text"), F.lit(groups)))

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        # The order of rows that arrive may change when a task is repeated.
        part = part.sort_values(["doc_id", "start", "text"], ignore_index=True)
        sizes = part["text"].str.len().to_numpy() + 1
        rows = [{"doc_id": None if pd.isna(d) else int(d), "start": s, "text": t}
                for d, s, t in zip(part["doc_id"], part["start"], part["text"])]
        return pd.DataFrame([(n, int(sizes[b].sum()), [rows[i] for i in b]) for n, b in best_fit(sizes, lengths)],
                            columns=["length", "used", "pieces"])

    return dealt.groupBy("group").applyInPandas(packed, SEQUENCE)
