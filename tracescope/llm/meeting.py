"""Rows that ask meet rows that stay put, without copies of either for every block of the other."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Asking rows handed on at a time.
ASKING = 2048


def meet(staying: DataFrame, asking: DataFrame, place: str,
         index: Callable[[pd.DataFrame], Callable[[pd.DataFrame], pd.DataFrame]], schema: str) -> DataFrame:
    """What ``index(staying rows)(asking rows)`` returns for the rows of each place.

    A place must have a bounded number of staying rows, as a task holds them
    together.  Any number may ask: these are read in pieces of ASKING rows.  Places
    where nothing stays or nobody asks give no rows.
    """
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, held, answer = None, [], None
        for part in parts:
            for (at, asks), rows in part.groupby([place, "_asks"], sort=False):
                if at != here:
                    here, held, answer = at, [], None
                if not asks:
                    held.append(rows)
                elif held:
                    answer = answer or index(pd.concat(held, ignore_index=True))
                    for begin in range(0, len(rows), ASKING):
                        yield answer(rows.iloc[begin:begin + ASKING])

    both = staying.withColumn("_asks", F.lit(False)).unionByName(
        asking.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    return both.repartition(place).sortWithinPartitions(place, "_asks").mapInPandas(run, schema)
