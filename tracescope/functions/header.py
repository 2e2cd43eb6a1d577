"""Columns derived from a trace's header: entry point, qualifiers, time buckets.

A header field is *present* when it exists, is not null and is not the text
``null`` (the shipper writes that text for unset fields); an empty string is
present.  All expressions expect a struct column named ``header``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entry-point and component item types, by numeric code.
SCREEN, BATCH, CHANNELTRX, SERVICE, QUERY, POM, CODE, OTHER, QUEUE = 0, 1, 2, 3, 4, 5, 6, 7, 9

# Names of the item types (code to name), as written in documents.
ITEM_TYPE_NAMES = {
    0: "SCREEN", 1: "BATCH", 2: "CHANNELTRX", 3: "SERVICE", 4: "QUERY", 5: "POM", 6: "CODE",
    7: "OTHER", 8: "ATM", 9: "QUEUE", 10: "STOREDPROCEDURE", 11: "CHANNEL", 12: "ESBHOST",
    13: "PLATFORM", 14: "MODULE", 15: "REFERENCEDATA", 16: "TABLE",
}

# Names of the header processType codes.
PROCESS_TYPE_NAMES = {
    0: "OLTP", 1: "BATCH", 2: "SFPROCESS", 3: "QUEUEDPROCESS", 4: "QUEUEDTRANSACTIONPROCESS",
    5: "CONCURRENT", 6: "COREQUEUEREMOTE", 7: "COREQUEUE",
}

# Names of platform ids carried by spans.
PLATFORM_NAMES = {"1": "CORE"}

# processType of a queued transaction: its entry point is the queue.
COREQUEUE = 7
# processState of a transaction that completed successfully.
SUCCESS = 3


def h(field: str) -> Column:
    return F.col("header").getField(field)


def present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit("null"))


def if_present(c: Column) -> Column:
    return F.when(present(c), c)


def entry_type() -> Column:
    """Entry-point type; first match wins: queue, screen, batch, channel transaction, other."""
    return (
        F.when(h("processType") == COREQUEUE, F.lit(QUEUE))
        .when(present(h("screenCode")), F.lit(SCREEN))
        .when(present(h("batchName")), F.lit(BATCH))
        .when(present(h("channelTrxName")), F.lit(CHANNELTRX))
        .otherwise(F.lit(OTHER))
    )


def entry_name() -> Column:
    """Entry-point name matching ``entry_type``; NULL for OTHER and for a queue without a name."""
    return (
        F.when(h("processType") == COREQUEUE, if_present(h("queueName")))
        .when(present(h("screenCode")), h("screenCode"))
        .when(present(h("batchName")), h("batchName"))
        .when(present(h("channelTrxName")), h("channelTrxName"))
    )


def exec_name() -> Column:
    return if_present(h("channelExecTrxName"))


def host_code() -> Column:
    return if_present(h("channelHostProcessCode"))


def type_name(code: Column, names: dict) -> Column:
    """Map a numeric code to its name through a literal map; unknown codes give NULL."""
    m = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, code)


def item_type_name(code: Column) -> Column:
    return type_name(code, ITEM_TYPE_NAMES)


def hour_bucket(time_text: Column) -> Column:
    """Hour of an ``HHmmss`` text times 10000 (``093015`` gives 90000); NULL unless six digits."""
    return F.when(time_text.rlike("^[0-9]{6}$"), F.substring(time_text, 1, 2).cast("int") * 10000)


def hour_of(time_text: Column) -> Column:
    """Hour of an ``HHmmss`` text as an int; NULL unless six digits."""
    return F.when(time_text.rlike("^[0-9]{6}$"), F.substring(time_text, 1, 2).cast("int"))


def month_start(date_text: Column) -> Column:
    """``yyyyMMdd`` to the first day of its month, ``yyyyMM01``."""
    return F.concat(F.substring(date_text, 1, 6), F.lit("01"))


def report_date(override: str | int | None = None) -> Column:
    """The header date, unless a non-zero ``yyyyMMdd`` override replaces it."""
    if override in (None, 0, "0", ""):
        return h("processDate")
    return F.lit(str(override))
