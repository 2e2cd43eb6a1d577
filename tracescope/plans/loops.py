"""Services that are called again while an earlier call of theirs still waits.

A walk through a trace's call tree remembers, for every name, its calls on the way
from the top to where the walk stands.  The last of them is the nearest earlier
call, so each span is looked at once, however deep the tree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracescope.operators.validate import accepted


def loops(names: Sequence[str], parents: Sequence[int]) -> Iterator[tuple[str, str, int]]:
    """Service, names from its nearest earlier call down to the new one, and calls between, for each re-entry.

    Span ``i`` has the id ``i + 2``; parents 0 and 1 are above all spans.
    """
    called: dict[int, list[int]] = {}
    for i, parent in enumerate(parents):
        called.setdefault(max(int(parent), 1) - 2, []).append(i)
    way: list[str] = []
    waiting: dict[str, list[int]] = {}
    # Spans still to be entered; those already entered stand as ~i until they are left.
    ahead = called.get(-1, [])[:]
    while ahead:
        i = ahead.pop()
        if i < 0:
            waiting[way.pop()].pop()
            continue
        name = names[i]
        earlier = waiting.setdefault(name, [])
        way.append(name)
        if earlier:
            yield name, "-".join(way[earlier[-1]:]), len(way) - 1 - earlier[-1]
        earlier.append(len(way) - 1)
        ahead.append(~i)
        ahead += called.get(i, [])


def _found(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        rows = [(*loop, n) for names, parents in zip(part["names"], part["parents"])
                for loop, n in Counter(loops(names, parents)).items()]
        yield pd.DataFrame(rows, columns=["servicename", "loop", "hops", "calls"])


def recursive_calls(traces: DataFrame) -> DataFrame:
    """Per service and loop: hops from the earlier call to the new one, new calls, and lines that have any."""
    names = F.expr("transform(sp, x -> x.name)")
    # Only traces that name a service twice can have a loop.
    repeating = accepted(traces).select(names.alias("names"), F.expr("transform(sp, x -> x.parent)").alias("parents")).where(
        F.size(F.array_distinct("names")) < F.size("names"))
    found = repeating.mapInPandas(_found, "servicename string, loop string, hops int, calls long")
    return found.groupBy("servicename", "loop", "hops").agg(
        F.sum("calls").alias("calls"), F.count(F.lit(1)).alias("traces"))
