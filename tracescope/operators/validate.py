"""Parse raw trace lines once and give each the first reason to reject it.

Reasons, checked in this order (the first that applies wins):

``malformed_json``   blank, not exactly one complete JSON object, or a field
                     of the wrong type (numbers where text is expected are fine)
``no_services``      ``services`` missing or null
``unnamed_service``  a span without ``serviceName``
``bad_order``        span ids, sorted, are not exactly 2..n+1 (an empty array passes)
``bad_header``       no header, or ``processDate`` not a real ``yyyyMMdd`` date
``dangling_parent``  a parent above 1 that names no span
``cycle``            following parents from some span never reaches 0 or 1
``missing_timing``   a span, or an executed query or POM, lacks a start or end

Null or negative parents mean 0 (no caller).  Path analyses accept
``missing_timing``; duration analyses do not.

The parse and the validation each run inside a Generate node
(``inline(array(struct(...)))``).  Filters on the results then stay above it,
so Catalyst cannot copy the parse or the tree walk into pushed-down
predicates: each line is parsed exactly once per plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracescope.functions import trees
from tracescope.sources.schema import CORRUPT, TEXT_FIELDS, TRACE, WRAPPED

REASONS = (
    "malformed_json", "no_services", "unnamed_service", "bad_order", "bad_header",
    "dangling_parent", "cycle", "missing_timing",
)

LINE_KEYS = ("file_path", "line_no", "received_at", "value")


def materialize(df: DataFrame, keep: list[str], cols: dict[str, Column]) -> DataFrame:
    """Compute ``cols`` once, behind a Generate node that filters cannot be pushed through."""
    packed = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select(*keep, F.inline(F.array(packed)))


# A line stands between these two, so text after its object can't pass for the end of the array.
_BEFORE, _AFTER = '{"header":{"transactionID":"<"}}', '{"header":{"transactionID":">"}}'
# The parser takes any value as text; only strings, numbers and null are right.
# A line is suspected for a value of another kind after a text field's name, or for a name written with escapes.
# The rare part, the value, is looked for first, then the name before it.
_SUSPECT = (r'(?="\s*:\s*(?:[\[{]|true\b|false\b))(?<=(?<!\\)"(?:' + "|".join(TEXT_FIELDS) + "))")
_ESCAPED_NAME = r'\\u[0-9a-fA-F]{4}[^"\s]*"\s*:'


def _mistyped(record: T.StructType, name: str) -> str:
    """Whether any text field of a record, or of one in its lists, holds an object, an array or a truth value."""
    parts = []
    for f in record:
        value = f"{name}.`{f.name}`"
        if isinstance(f.dataType, T.StringType):
            parts.append(f"schema_of_variant({value}) rlike '^(OBJECT|ARRAY|BOOLEAN)'")
        elif isinstance(f.dataType, T.ArrayType):
            item = f"{name}_{f.name[0]}"
            parts.append(f"exists({value}, {item} -> {_mistyped(f.dataType.elementType, item)})")
        elif isinstance(f.dataType, T.StructType):
            parts.append(_mistyped(f.dataType, value))
    return "(" + " or ".join(f"coalesce({p}, false)" for p in parts) + ")"


def typed_text(kind: T.DataType) -> T.DataType:
    """The schema with text fields that keep the type of what they hold."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, typed_text(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(typed_text(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


# Only a suspected line is parsed again, with text fields that keep their type.
_MISTYPED_TEXT = ("exists(array(try_variant_get(try_parse_json(value), '$', '" + typed_text(TRACE).simpleString()
                  + "')), typed -> " + _mistyped(TRACE, "typed") + ")")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Raw lines to ``header``, ``services``, ``json_ok`` and ``transactionid``.

    ``transactionid`` is the header's id as text with every digit (a JSON
    number is kept as written), or NULL when the line has no parseable id.
    """
    wrapped = F.from_json(
        F.concat(F.lit('{"t":[' + _BEFORE + ","), F.col("value"), F.lit("," + _AFTER + "]}")),
        WRAPPED,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"},
    )
    suspect = F.col("value").rlike(_SUSPECT) | (F.col("value").contains("\\u") & F.col("value").rlike(_ESCAPED_NAME))
    parsed = materialize(lines, lines.columns, {
        "w": wrapped, "mistyped": F.when(suspect, F.expr(_MISTYPED_TEXT)).otherwise(False)})
    w = F.col("w")
    mark = lambda at: F.coalesce(F.get(w.getField("t"), at).getField("header").getField("transactionID"), F.lit(""))
    trace = F.get(w.getField("t"), 1)
    ok = (w.getField(CORRUPT).isNull() & (F.size(w.getField("t")) == 3) & (mark(0) == "<") & (mark(2) == ">")
          & trace.isNotNull() & ~F.col("mistyped"))
    return parsed.select(
        *lines.columns,
        ok.alias("json_ok"),
        F.when(ok, trace.getField("header")).alias("header"),
        F.when(ok, trace.getField("services")).alias("services"),
        trace.getField("header").getField("transactionID").alias("transactionid"),
    )


_NORM_PARENT = "if(s.parent is null or s.parent < 0, 0, s.parent)"

# sort_array orders structs with Spark's native comparator (array_sort would
# call an interpreted lambda per comparison); the id comes first, so spans
# sort by id.
_SLIM_SPANS = (
    "sort_array(transform(services, s -> named_struct("
    "'order', s.order, "
    f"'parent', {_NORM_PARENT}, "
    "'name', s.serviceName, "
    "'start', s.startTime, "
    "'end', s.endTime, "
    "'incl', try_subtract(s.endTime, s.startTime), "
    "'rc', s.returnCode, "
    "'channel', s.channelId, "
    "'platform', s.platformId, "
    "'queries', s.queries, "
    "'poms', s.poms)))"
)

_OPS_MISSING_TIME = (
    "exists(coalesce({lst}, array()), q -> coalesce(q.isExecuted, false) "
    "and (q.startTime is null or q.endTime is null))"
)


def _reason_expr() -> Column:
    n = "size(services)"
    walk = trees.ancestor_walk(f"transform(sp, x -> if(x.parent > {n} + 1, 0, x.parent))")
    timing = (
        "exists(services, s -> s.startTime is null or s.endTime is null or "
        + _OPS_MISSING_TIME.format(lst="s.queries") + " or "
        + _OPS_MISSING_TIME.format(lst="s.poms") + ")"
    )
    sql = f"""
    CASE
      WHEN NOT json_ok THEN 'malformed_json'
      WHEN services IS NULL THEN 'no_services'
      WHEN exists(services, s -> s.serviceName IS NULL) THEN 'unnamed_service'
      WHEN NOT (sort_array(transform(services, s -> s.order)) <=> transform(services, (s, i) -> i + 2))
        THEN 'bad_order'
      WHEN header IS NULL OR header.processDate IS NULL
        OR NOT header.processDate rlike '^[0-9]{{8}}$'
        OR try_to_date(header.processDate, 'yyyyMMdd') IS NULL THEN 'bad_header'
      WHEN exists(services, s -> s.parent > {n} + 1) THEN 'dangling_parent'
      WHEN exists({walk}.a, x -> x >= 2) THEN 'cycle'
      WHEN coalesce({timing}, false) THEN 'missing_timing'
    END"""
    return F.expr(sql)


def validate(parsed: DataFrame) -> DataFrame:
    """Add ``sp`` (spans sorted by id, parents normalised) and ``reject_reason``."""
    keep = [c for c in parsed.columns if c != "services"]
    with_sp = materialize(parsed, keep + ["services"], {"sp": F.expr(_SLIM_SPANS)})
    return materialize(with_sp, keep + ["sp"], {"reject_reason": _reason_expr()})


def parse_traces(lines: DataFrame) -> DataFrame:
    """Raw trace lines to validated traces, one row per line.

    Columns: the line's own columns, ``json_ok``, ``header``, ``transactionid``,
    ``sp`` and ``reject_reason``.
    """
    return validate(parse_lines(lines))


def line_digest(traces: DataFrame) -> Column:
    """SHA-256 of a line's text: taken from a stored ``digest`` column, else computed.

    Reports that compare whole line texts key on the digest, so texts never
    cross a shuffle and a stored trace table need not keep them.
    """
    if "digest" in traces.columns:
        return F.col("digest")
    return F.sha2(F.col("value"), 256)


def accepted(traces: DataFrame, timing: bool = False) -> DataFrame:
    """Traces an analysis may use.

    With ``timing`` the duration analyses' rule applies (no reject at all);
    without it path analyses also take ``missing_timing`` traces.
    """
    r = F.col("reject_reason")
    if timing:
        return traces.where(r.isNull())
    return traces.where(r.isNull() | (r == F.lit("missing_timing")))
