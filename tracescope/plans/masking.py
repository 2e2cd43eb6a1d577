"""Copies of traces for development and tests, without personal data."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracescope.operators.validate import materialize, parse_traces, typed_text
from tracescope.session import cut_lineage
from tracescope.sources.schema import TRACE
from tracescope.sources.trace_lines import folder_day, platform_of, spread

#: Fields that name a person or a machine, and fields of free text, which may name anyone.
PERSONAL = ("userCode", "sessionId", "clientIp")
FREE_TEXT = ("additionalInfos", "referenceData")


def pseudonym(text: Column, secret: str) -> Column:
    """16 hex digits that stand for ``text`` and can't be told without the secret; null and empty texts stay."""
    digest = F.sha2(F.concat(F.lit(secret), text).cast("binary"), 256)
    return F.when(text == "", text).otherwise(F.substring(digest, 1, 16))


def _without(kind: T.DataType, names: tuple[str, ...]) -> T.DataType:
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _without(f.dataType, names)) for f in kind if f.name not in names])
    return T.ArrayType(_without(kind.elementType, names)) if isinstance(kind, T.ArrayType) else kind


def pseudonymise(lines: DataFrame, secret: str) -> DataFrame:
    """Raw lines with pseudonyms for people, in columns of their own and in ``value``.

    ``value`` keeps the known fields but free text, each as the number or text that it
    was (numbers of up to 38 digits), so the analyses and the reasons to reject a line
    give the same for the copy.  Lines that can't be parsed are left out.
    """
    traces = parse_traces(spread(lines)).where("reject_reason is distinct from 'malformed_json'")
    names = {f: pseudonym(F.col(f"header.{f}"), secret) for f in PERSONAL}
    traces = materialize(traces, ["file_path", "line_no", "received_at"], {
        **{f.lower(): c for f, c in names.items()},
        # Parsed again with text fields that keep their kind: a number isn't to become a text.
        "trace": F.from_json("value", typed_text(_without(TRACE, FREE_TEXT)))})
    header = F.struct(*[F.col(f.lower() if f in PERSONAL else f"trace.header.{f}").alias(f) for f in TRACE["header"].dataType.names])
    copy = F.struct(F.when(F.col("trace.header").isNotNull(), header).alias("header"), F.col("trace.services").alias("services"))
    return traces.select("file_path", "line_no", "received_at", *[f.lower() for f in PERSONAL], F.to_json(copy).alias("value"))


def deliver_copy(lines: DataFrame, root: str, secret: str) -> DataFrame:
    """Write the copy of ``lines`` under ``root`` and return its rows.

    ``copy`` holds JSON-lines files in folders for each platform and arrival day, which
    ``read_trace_files`` reads; ``unreadable`` holds the place of each line that can't be
    parsed, and its text, which may name people and so must not be handed on.
    """
    rows = cut_lineage(pseudonymise(lines, secret))
    rows.select("value", platform_of().alias("platform"), folder_day().alias("arrival")).write.partitionBy(
        "platform", "arrival").text(os.path.join(root, "copy"))
    parse_traces(spread(lines)).where("reject_reason = 'malformed_json'").select(
        "file_path", "line_no", "reject_reason", "value").write.parquet(os.path.join(root, "unreadable"))
    return rows
