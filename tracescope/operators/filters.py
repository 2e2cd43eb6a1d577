"""Row filters over validated traces.

All filters read header fields only, so they run before any span is
exploded.  Patterns match the *whole* value: a bare ``rlike`` would accept a
substring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracescope.functions.header import SUCCESS, h

WILDCARDS = ("all", "*", ".*")


def channel_condition(pattern: str | None = None, code: str | None = None):
    """Condition keeping a whole-match of ``pattern`` or equality with the zero-padded ``code``.

    Either argument may be a wildcard (``all``, ``*``, ``.*``), which keeps
    everything; None leaves that alternative out.  Returns None when nothing
    is filtered.
    """
    if pattern in WILDCARDS or code in WILDCARDS:
        return None
    ch = h("entranceChannelCode")
    parts = []
    if pattern is not None:
        parts.append(ch.rlike(r"\A(?:" + pattern + r")\z"))
    if code is not None:
        parts.append(ch == F.lit(str(code).rjust(3, "0")))
    if not parts:
        return None
    cond = parts[0]
    for p in parts[1:]:
        cond = cond | p
    return F.coalesce(cond, F.lit(False))


def filter_channel(traces: DataFrame, pattern: str | None = None, code: str | None = None) -> DataFrame:
    """Traces whose whole entrance channel matches ``pattern`` or equals the padded ``code``."""
    cond = channel_condition(pattern, code)
    return traces if cond is None else traces.where(cond)


def successful(traces: DataFrame) -> DataFrame:
    """Transactions that completed (processState 3); a missing state is not success."""
    return traces.where(F.coalesce(h("processState") == SUCCESS, F.lit(False)))


def process_time_between(traces: DataFrame, lower: str, upper: str) -> DataFrame:
    """Traces whose six-digit ``HHmmss`` process time lies strictly between the bounds."""
    t = h("processTime")
    return traces.where(t.rlike("^[0-9]{6}$") & (t > F.lit(lower)) & (t < F.lit(upper)))


def working_hours(traces: DataFrame) -> DataFrame:
    """Traces processed strictly between 09:00:00 and 18:00:00."""
    return process_time_between(traces, "090000", "180000")


def transaction(traces: DataFrame, transaction_id: str) -> DataFrame:
    """Lines of one transaction by exact text id; ``0`` keeps every line."""
    if str(transaction_id) == "0":
        return traces
    return traces.where(F.col("transactionid") == F.lit(str(transaction_id)))
