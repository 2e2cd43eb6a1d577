"""The trace validation and the four analyses written as plain SQL (DuckDB dialect).

A second, independent formulation used to test the Spark plans: JSON is read
with JSON path functions, spans and operations become rows, call chains come
from a recursive query that builds each span's path from its caller's, and
self times from a join of spans with their children.  The tables are read as
views under their own names (``trace_lines``).
"""

from __future__ import annotations

RUN_TIME_TEXT = "1712815200000"


def _missing_or(x: str, path: str, types: str) -> str:
    return f"coalesce(json_type({x}, '{path}') IN ({types}), true)"


def _int_ok(x: str, path: str, sql_type: str) -> str:
    return (f"coalesce(json_type({x}, '{path}') = 'NULL' OR (json_type({x}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST(json_extract_string({x}, '{path}') AS {sql_type}) IS NOT NULL), true)")


def _fields_ok(x: str, ints: list[str], longs: list[str], bools: list[str], arrays: list[str],
               objects: list[str]) -> str:
    parts = [f"json_type({x}) IN ('OBJECT', 'NULL')"]
    parts += [_int_ok(x, f"$.{f}", "INTEGER") for f in ints]
    parts += [_int_ok(x, f"$.{f}", "BIGINT") for f in longs]
    parts += [_missing_or(x, f"$.{f}", "'BOOLEAN', 'NULL'") for f in bools]
    parts += [_missing_or(x, f"$.{f}", "'ARRAY', 'NULL'") for f in arrays]
    parts += [_missing_or(x, f"$.{f}", "'OBJECT', 'NULL'") for f in objects]
    return "(" + " AND ".join(parts) + ")"


_SPAN_OK = _fields_ok("s", ["order", "parent", "returnCode", "level"], ["startTime", "endTime"], [],
                      ["queries", "poms"], ["additionalInfos"])
_QUERY_OK = _fields_ok("o", ["order", "parent", "type"], ["startTime", "endTime"], ["isExecuted"], [], [])
_POM_OK = _fields_ok("o", [], ["startTime", "endTime"], ["isExecuted"], [], [])
_HEADER_OK = ("(" + _missing_or("j", "$.header", "'OBJECT', 'NULL'") + " AND "
              + _missing_or("j", "$.services", "'ARRAY', 'NULL'") + " AND "
              + " AND ".join(_int_ok("j", f"$.header.{f}", "INTEGER")
                             for f in ("processState", "processType", "transactionState")) + ")")


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> 'null')"


_ENTRY_TYPE = (f"CASE WHEN processtype = 7 THEN 9 WHEN {_present('screencode')} THEN 0 "
               f"WHEN {_present('batchname')} THEN 1 WHEN {_present('channeltrxname')} THEN 2 ELSE 7 END")
_ENTRY_NAME = (f"CASE WHEN processtype = 7 THEN CASE WHEN {_present('queuename')} THEN queuename END "
               f"WHEN {_present('screencode')} THEN screencode WHEN {_present('batchname')} THEN batchname "
               f"WHEN {_present('channeltrxname')} THEN channeltrxname END")

_BASE = f"""
WITH RECURSIVE raw AS (
  SELECT file_path, line_no, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM trace_lines /*lines*/
),
objs AS (
  SELECT file_path, line_no, j FROM raw WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
span_list AS (
  SELECT file_path, line_no, json_extract(j, '$.services[*]') AS l
  FROM objs WHERE json_type(j, '$.services') = 'ARRAY'
),
span_json AS (
  SELECT file_path, line_no, unnest(l) AS s, generate_subscripts(l, 1) AS pos FROM span_list
),
op_list AS (
  SELECT file_path, line_no, pos, 4 AS kind, json_extract(s, '$.queries[*]') AS l FROM span_json
   WHERE json_type(s) = 'OBJECT' AND json_type(s, '$.queries') = 'ARRAY'
  UNION ALL
  SELECT file_path, line_no, pos, 5, json_extract(s, '$.poms[*]') FROM span_json
   WHERE json_type(s) = 'OBJECT' AND json_type(s, '$.poms') = 'ARRAY'
),
op_json AS (
  SELECT file_path, line_no, pos, kind, unnest(l) AS o, generate_subscripts(l, 1) AS op_index FROM op_list
),
bad_types AS (
  SELECT DISTINCT file_path, line_no FROM span_json WHERE NOT {_SPAN_OK}
  UNION
  SELECT DISTINCT file_path, line_no FROM op_json
   WHERE NOT (CASE WHEN kind = 4 THEN {_QUERY_OK} ELSE {_POM_OK} END)
  UNION
  SELECT file_path, line_no FROM objs WHERE NOT {_HEADER_OK}
),
typed AS (
  SELECT o.file_path, o.line_no, o.j,
         coalesce(json_type(o.j, '$.header') = 'OBJECT', false) AS has_header,
         coalesce(json_type(o.j, '$.services') = 'ARRAY', false) AS has_services,
         json_extract_string(o.j, '$.header.processDate') AS processdate,
         json_extract_string(o.j, '$.header.processTime') AS processtime,
         json_extract_string(o.j, '$.header.entranceChannelCode') AS channelcode,
         TRY_CAST(json_extract_string(o.j, '$.header.processState') AS INTEGER) AS processstate,
         TRY_CAST(json_extract_string(o.j, '$.header.processType') AS INTEGER) AS processtype,
         json_extract_string(o.j, '$.header.screenCode') AS screencode,
         json_extract_string(o.j, '$.header.batchName') AS batchname,
         json_extract_string(o.j, '$.header.queueName') AS queuename,
         json_extract_string(o.j, '$.header.channelTrxName') AS channeltrxname,
         json_extract_string(o.j, '$.header.channelExecTrxName') AS exec_raw,
         json_extract_string(o.j, '$.header.channelHostProcessCode') AS host_raw,
         json_extract_string(o.j, '$.header.userCode') AS usercode,
         json_extract_string(o.j, '$.header.jvmID') AS jvmid,
         json_extract_string(o.j, '$.header.transactionID') AS transactionid
  FROM objs o ANTI JOIN bad_types b ON o.file_path = b.file_path AND o.line_no = b.line_no
),
spans AS (
  SELECT file_path, line_no,
         CASE WHEN json_type(s) = 'OBJECT' THEN json_extract_string(s, '$.serviceName') END AS name,
         TRY_CAST(json_extract_string(s, '$.order') AS INTEGER) AS ord,
         CASE WHEN coalesce(TRY_CAST(json_extract_string(s, '$.parent') AS INTEGER), 0) < 0 THEN 0
              ELSE coalesce(TRY_CAST(json_extract_string(s, '$.parent') AS INTEGER), 0) END AS par,
         TRY_CAST(json_extract_string(s, '$.startTime') AS BIGINT) AS st,
         TRY_CAST(json_extract_string(s, '$.endTime') AS BIGINT) AS en,
         TRY_CAST(json_extract_string(s, '$.returnCode') AS INTEGER) AS rc,
         json_extract_string(s, '$.channelId') AS channelid,
         json_extract_string(s, '$.platformId') AS platformid,
         pos
  FROM span_json
),
ops AS (
  SELECT file_path, line_no, pos, kind, op_index,
         json_extract_string(o, CASE WHEN kind = 4 THEN '$.queryName' ELSE '$.pomName' END) AS name,
         coalesce(TRY_CAST(json_extract_string(o, '$.isExecuted') AS BOOLEAN), false) AS executed,
         TRY_CAST(json_extract_string(o, '$.startTime') AS BIGINT) AS st,
         TRY_CAST(json_extract_string(o, '$.endTime') AS BIGINT) AS en,
         CASE WHEN kind = 4 THEN json_extract_string(o, '$.tables') END AS tables
  FROM op_json WHERE json_type(o) = 'OBJECT'
),
span_stats AS (
  SELECT file_path, line_no, count(*) AS n,
         bool_or(name IS NULL) AS unnamed,
         bool_or(ord IS NULL) AS null_order,
         list_sort(list(ord)) AS orders,
         max(par) AS max_parent,
         bool_or(st IS NULL OR en IS NULL) AS span_untimed
  FROM spans GROUP BY file_path, line_no
),
op_untimed AS (
  SELECT DISTINCT file_path, line_no FROM ops WHERE executed AND (st IS NULL OR en IS NULL)
),
structural AS (
  SELECT t.*, coalesce(ss.n, 0) AS n, ss.unnamed, ss.null_order, ss.orders, ss.max_parent,
         coalesce(ss.span_untimed, false) OR ou.file_path IS NOT NULL AS untimed,
         CASE
           WHEN NOT t.has_services THEN 'no_services'
           WHEN coalesce(ss.unnamed, false) THEN 'unnamed_service'
           WHEN coalesce(ss.null_order, false) OR coalesce(ss.orders, []) <> range(2, coalesce(ss.n, 0) + 2)
             THEN 'bad_order'
           WHEN NOT coalesce(t.has_header, false) OR t.processdate IS NULL
             OR NOT regexp_full_match(t.processdate, '[0-9]{{8}}')
             OR try_strptime(t.processdate, '%Y%m%d') IS NULL THEN 'bad_header'
           WHEN coalesce(ss.max_parent, 0) > coalesce(ss.n, 0) + 1 THEN 'dangling_parent'
         END AS early_reason
  FROM typed t
  LEFT JOIN span_stats ss ON t.file_path = ss.file_path AND t.line_no = ss.line_no
  LEFT JOIN op_untimed ou ON t.file_path = ou.file_path AND t.line_no = ou.line_no
),
tree_spans AS (
  SELECT s.* FROM spans s JOIN structural t ON s.file_path = t.file_path AND s.line_no = t.line_no
  WHERE t.early_reason IS NULL
),
walk AS (
  SELECT file_path, line_no, ord, par AS top, name AS up_names, name AS down_names, 1 AS depth
  FROM tree_spans WHERE par <= 1
  UNION ALL
  SELECT c.file_path, c.line_no, c.ord, w.top, c.name || chr(1) || w.up_names,
         w.down_names || chr(1) || c.name, w.depth + 1
  FROM walk w JOIN tree_spans c ON c.file_path = w.file_path AND c.line_no = w.line_no AND c.par = w.ord
),
reached AS (
  SELECT file_path, line_no, count(*) AS reached FROM walk GROUP BY file_path, line_no
),
validated AS (
  SELECT t.*,
         CASE
           WHEN t.early_reason IS NOT NULL THEN t.early_reason
           WHEN coalesce(r.reached, 0) < t.n THEN 'cycle'
           WHEN t.untimed THEN 'missing_timing'
         END AS reject_reason,
         {_ENTRY_TYPE} AS type,
         {_ENTRY_NAME} AS entrypointname,
         CASE WHEN {_present('t.exec_raw')} THEN t.exec_raw END AS exec,
         CASE WHEN {_present('t.host_raw')} THEN t.host_raw END AS host
  FROM structural t LEFT JOIN reached r ON t.file_path = r.file_path AND t.line_no = r.line_no
)
"""

# Every line with its first reject reason (NULL when usable) and its transaction id,
# which is available whenever the line is one JSON object, mistyped fields or not.
REJECT_REASONS_SQL = _BASE + """
SELECT l.file_path, l.line_no,
       json_extract_string(o.j, '$.header.transactionID') AS transactionid,
       CASE WHEN v.file_path IS NULL THEN 'malformed_json' ELSE v.reject_reason END AS reject_reason
FROM trace_lines l
LEFT JOIN objs o ON l.file_path = o.file_path AND l.line_no = o.line_no
LEFT JOIN validated v ON l.file_path = v.file_path AND l.line_no = v.line_no
"""

_PATH_CTX = """
paths AS (
  SELECT w.*, v.processdate, v.channelcode, v.type, v.entrypointname, v.exec, v.host,
         CASE WHEN w.top = 1 THEN coalesce(v.entrypointname, 'null') ELSE 'root' END AS label
  FROM walk w JOIN validated v ON w.file_path = v.file_path AND w.line_no = v.line_no
  WHERE v.reject_reason IS NULL OR v.reject_reason = 'missing_timing'
)
"""

# Call-tree counts: per entry key, service and caller chain (upward), the spans reached that way.
CALL_TREE_COUNTS_SQL = _BASE + "," + _PATH_CTX + f"""
SELECT '{RUN_TIME_TEXT}' AS executiontime, '*' AS platform, channelcode, entrypointname, type,
       s.name AS servicename, CAST(count(*) AS BIGINT) AS count,
       replace(p.up_names, chr(1), '-') || '-' || p.label || coalesce('-' || p.exec, '') AS path,
       p.exec AS channelExecTrxName, p.host AS channelHostProcessCode, processdate
FROM paths p JOIN tree_spans s ON s.file_path = p.file_path AND s.line_no = p.line_no AND s.ord = p.ord
WHERE s.par > 0
GROUP BY ALL
"""

# Dependency-tree counts: per entry key, entry service and top-down chain, the leaves reached that way.
DEPENDENCY_TREE_COUNTS_SQL = _BASE + "," + _PATH_CTX + f""",
leaves AS (
  SELECT s.* FROM tree_spans s
  WHERE s.par > 0 AND NOT EXISTS (
    SELECT 1 FROM tree_spans c WHERE c.file_path = s.file_path AND c.line_no = s.line_no AND c.par = s.ord)
),
entry AS (SELECT file_path, line_no, name AS entryservice FROM tree_spans WHERE ord = 2)
SELECT '{RUN_TIME_TEXT}' AS executiontime, '*' AS platform, p.channelcode, p.entrypointname, p.type,
       e.entryservice AS servicename, CAST(count(*) AS BIGINT) AS count,
       p.label || '-' || replace(p.down_names, chr(1), '-') AS path,
       p.exec AS channelExecTrxName, p.host AS channelHostProcessCode, p.processdate
FROM leaves l
JOIN paths p ON p.file_path = l.file_path AND p.line_no = l.line_no AND p.ord = l.ord
JOIN entry e ON e.file_path = l.file_path AND e.line_no = l.line_no
GROUP BY ALL
"""

_DURATION_CTX = """
ok AS (
  SELECT * FROM validated WHERE reject_reason IS NULL AND processstate = 3
),
ok_spans AS (
  SELECT s.*, s.en - s.st AS incl FROM tree_spans s JOIN ok USING (file_path, line_no)
),
child_sums AS (
  SELECT p.file_path, p.line_no, p.ord, CAST(coalesce(sum(c.incl), 0) AS BIGINT) AS kids
  FROM ok_spans p LEFT JOIN ok_spans c ON c.file_path = p.file_path AND c.line_no = p.line_no AND c.par = p.ord
  GROUP BY p.file_path, p.line_no, p.ord
)
"""

# Transaction details: per entry key, entry service and service, total self time and span count.
TRANSACTION_SELF_TIMES_SQL = _BASE + "," + _DURATION_CTX + f""",
entry AS (SELECT file_path, line_no, name AS entryservice FROM ok_spans WHERE ord = 2)
SELECT '{RUN_TIME_TEXT}' AS executiontime, '*' AS platform, v.channelcode, v.entrypointname, v.type,
       e.entryservice AS entryservicename, s.name AS name,
       CAST(sum(s.incl - k.kids) AS BIGINT) AS totalduration, CAST(count(*) AS BIGINT) AS callcount,
       CASE WHEN v.type = 2 THEN v.exec END AS channelExecTrxName,
       CASE WHEN v.type = 2 THEN v.host END AS channelHostProcessCode, v.processdate
FROM ok_spans s
JOIN child_sums k ON k.file_path = s.file_path AND k.line_no = s.line_no AND k.ord = s.ord
JOIN ok v ON v.file_path = s.file_path AND v.line_no = s.line_no
LEFT JOIN entry e ON e.file_path = s.file_path AND e.line_no = s.line_no
GROUP BY ALL
"""

# Service details: per day, hour, channel, service and component, total time and count.
SERVICE_COMPONENT_TIMES_SQL = _BASE + "," + _DURATION_CTX + f""",
executed AS (
  SELECT o.file_path, o.line_no, s.ord, o.name, o.kind, o.en - o.st AS d
  FROM ops o JOIN ok_spans s ON s.file_path = o.file_path AND s.line_no = o.line_no AND s.pos = o.pos
  WHERE o.executed
),
op_sums AS (
  SELECT file_path, line_no, ord, CAST(sum(d) AS BIGINT) AS d FROM executed GROUP BY ALL
),
components AS (
  SELECT p.file_path, p.line_no, p.name AS servicename, c.name AS name, 3 AS type, c.incl AS d
  FROM ok_spans c JOIN ok_spans p ON p.file_path = c.file_path AND p.line_no = c.line_no AND p.ord = c.par
  UNION ALL
  SELECT e.file_path, e.line_no, s.name, e.name, e.kind, e.d
  FROM executed e JOIN ok_spans s ON s.file_path = e.file_path AND s.line_no = e.line_no AND s.ord = e.ord
  UNION ALL
  SELECT s.file_path, s.line_no, s.name, 'code', 6, s.incl - k.kids - coalesce(o.d, 0)
  FROM ok_spans s
  JOIN child_sums k ON k.file_path = s.file_path AND k.line_no = s.line_no AND k.ord = s.ord
  LEFT JOIN op_sums o ON o.file_path = s.file_path AND o.line_no = s.line_no AND o.ord = s.ord
)
SELECT '{RUN_TIME_TEXT}' AS executiontime, '*' AS platform, v.channelcode, c.servicename, c.name,
       c.type, CAST(sum(c.d) AS BIGINT) AS totalduration, CAST(count(*) AS BIGINT) AS callcount,
       CASE WHEN regexp_full_match(v.processtime, '[0-9]{{6}}')
            THEN CAST(substr(v.processtime, 1, 2) AS INTEGER) * 10000 END AS processtime,
       v.processdate
FROM components c JOIN ok v ON v.file_path = c.file_path AND v.line_no = c.line_no
GROUP BY ALL
"""


# Monthly call-tree counts: the daily counts summed per month (dates as yyyyMM01).
MONTHLY_CALL_TREE_COUNTS_SQL = f"""
SELECT executiontime, platform, channelcode, entrypointname, type, servicename,
       CAST(sum(count) AS BIGINT) AS count, path, channelExecTrxName, channelHostProcessCode,
       substr(processdate, 1, 6) || '01' AS processdate
FROM ({CALL_TREE_COUNTS_SQL}) GROUP BY ALL
"""

# Monthly dependency-tree counts: the daily counts summed per month.
MONTHLY_DEPENDENCY_TREE_COUNTS_SQL = f"""
SELECT executiontime, platform, channelcode, entrypointname, type, servicename,
       CAST(sum(count) AS BIGINT) AS count, path, channelExecTrxName, channelHostProcessCode,
       substr(processdate, 1, 6) || '01' AS processdate
FROM ({DEPENDENCY_TREE_COUNTS_SQL}) GROUP BY ALL
"""

# Monthly transaction details: the daily totals and counts summed per month.
MONTHLY_TRANSACTION_SELF_TIMES_SQL = f"""
SELECT executiontime, platform, channelcode, entrypointname, type, entryservicename, name,
       CAST(sum(totalduration) AS BIGINT) AS totalduration, CAST(sum(callcount) AS BIGINT) AS callcount,
       channelExecTrxName, channelHostProcessCode, substr(processdate, 1, 6) || '01' AS processdate
FROM ({TRANSACTION_SELF_TIMES_SQL}) GROUP BY ALL
"""

# Monthly service details: all hours and days of a month summed, hour 0.
MONTHLY_SERVICE_COMPONENT_TIMES_SQL = f"""
SELECT executiontime, platform, channelcode, servicename, name, type,
       CAST(sum(totalduration) AS BIGINT) AS totalduration, CAST(sum(callcount) AS BIGINT) AS callcount,
       0 AS processtime, substr(processdate, 1, 6) || '01' AS processdate
FROM ({SERVICE_COMPONENT_TIMES_SQL}) GROUP BY ALL
"""


_USABLE = "(v.reject_reason IS NULL OR v.reject_reason = 'missing_timing')"

# One row per span of a usable trace, with inclusive time and depth.
FLAT_SPANS_SQL = _BASE + """
SELECT s.file_path, s.line_no, s.ord AS span_order, s.par AS parent, s.name AS servicename,
       s.st AS starttime, s.en AS endtime, s.en - s.st AS inclusive, w.depth
FROM tree_spans s
JOIN validated v ON v.file_path = s.file_path AND v.line_no = s.line_no
JOIN walk w ON w.file_path = s.file_path AND w.line_no = s.line_no AND w.ord = s.ord
WHERE """ + _USABLE + """
"""

# One row per called span: its caller chain upward, as text and as a count of names.
CALLER_PATHS_SQL = _BASE + "," + _PATH_CTX + """
SELECT p.file_path, p.line_no, p.ord AS span_order, s.name AS servicename,
       replace(p.up_names, chr(1), '-') || '-' || p.label || coalesce('-' || p.exec, '') AS path,
       CAST(p.depth + 1 + CASE WHEN p.exec IS NULL THEN 0 ELSE 1 END AS INTEGER) AS levels
FROM paths p JOIN tree_spans s ON s.file_path = p.file_path AND s.line_no = p.line_no AND s.ord = p.ord
WHERE s.par > 0
"""

# Spans that no span of the same trace names as parent.
LEAF_SPAN_ROWS_SQL = _BASE + """
SELECT s.file_path, s.line_no, s.ord AS span_order, s.par AS parent, s.name AS servicename
FROM tree_spans s JOIN validated v ON v.file_path = s.file_path AND v.line_no = s.line_no
WHERE """ + _USABLE + """ AND NOT EXISTS (
  SELECT 1 FROM tree_spans c WHERE c.file_path = s.file_path AND c.line_no = s.line_no AND c.par = s.ord)
"""

# One row per called leaf: the chain from the top down to it.
DEPENDENCY_PATHS_SQL = _BASE + "," + _PATH_CTX + """,
entry AS (SELECT file_path, line_no, name AS entryservice FROM tree_spans WHERE ord = 2)
SELECT p.file_path, p.line_no, p.ord AS span_order, e.entryservice AS entryservicename,
       p.label || '-' || replace(p.down_names, chr(1), '-') AS path, CAST(p.depth + 1 AS INTEGER) AS levels
FROM paths p
JOIN tree_spans s ON s.file_path = p.file_path AND s.line_no = p.line_no AND s.ord = p.ord
JOIN entry e ON e.file_path = p.file_path AND e.line_no = p.line_no
WHERE s.par > 0 AND NOT EXISTS (
  SELECT 1 FROM tree_spans c WHERE c.file_path = s.file_path AND c.line_no = s.line_no AND c.par = s.ord)
"""

# One row per span of a valid trace: inclusive time, direct children and self time.
SPAN_SELF_TIMES_SQL = _BASE + """,
valid_spans AS (
  SELECT s.*, s.en - s.st AS incl FROM tree_spans s
  JOIN validated v ON v.file_path = s.file_path AND v.line_no = s.line_no WHERE v.reject_reason IS NULL
)
SELECT p.file_path, p.line_no, p.ord AS span_order, p.name AS servicename, p.incl AS inclusive,
       CAST(count(c.ord) AS INTEGER) AS children, p.incl - CAST(coalesce(sum(c.incl), 0) AS BIGINT) AS selftime
FROM valid_spans p
LEFT JOIN valid_spans c ON c.file_path = p.file_path AND c.line_no = p.line_no AND c.par = p.ord
GROUP BY p.file_path, p.line_no, p.ord, p.name, p.incl
"""

# Entry-point type, its name and the entry name of every usable trace.
ENTRY_POINT_ROWS_SQL = _BASE + """
SELECT v.file_path, v.line_no, v.type,
       CASE v.type WHEN 0 THEN 'SCREEN' WHEN 1 THEN 'BATCH' WHEN 2 THEN 'CHANNELTRX'
                   WHEN 7 THEN 'OTHER' WHEN 9 THEN 'QUEUE' END AS typename,
       v.entrypointname
FROM validated v WHERE """ + _USABLE + """
"""

# Rejected lines per platform, arrival day and reason, beside all lines of that day.
REJECTS_BY_DAY_SQL = f"""
WITH r AS ({REJECT_REASONS_SQL}),
d AS (
  SELECT split_part(file_path, '/', 1) AS platform, split_part(file_path, '/', 2) AS folder_day,
         reject_reason FROM r
)
SELECT platform, folder_day, reject_reason, count(*) AS lines,
       (SELECT count(*) FROM d d2 WHERE d2.platform = d.platform AND d2.folder_day = d.folder_day) AS total_lines
FROM d WHERE reject_reason IS NOT NULL GROUP BY platform, folder_day, reject_reason
"""

# Per entry service, channel and day: transactions and inner calls.
ENTRY_SERVICE_CALL_COUNTS_SQL = _BASE + """,
entry AS (SELECT file_path, line_no, name AS entryservice FROM tree_spans WHERE ord = 2)
SELECT v.channelcode, v.processdate, e.entryservice AS entryservicename, count(*) AS callcount,
       CAST(sum(v.n - 1) AS BIGINT) AS innercallcount
FROM validated v JOIN entry e ON e.file_path = v.file_path AND e.line_no = v.line_no
WHERE """ + _USABLE + """ AND v.n > 0
GROUP BY ALL
"""

# Transactions, spans and successes per day, hour and channel.
HOURLY_TRAFFIC_SQL = _BASE + """
SELECT v.processdate,
       CASE WHEN regexp_full_match(v.processtime, '[0-9]{6}') THEN CAST(substr(v.processtime, 1, 2) AS INTEGER) END AS hour,
       v.channelcode, count(*) AS traces, CAST(sum(v.n) AS BIGINT) AS spans,
       count(*) FILTER (WHERE v.processstate = 3) AS successful
FROM validated v WHERE """ + _USABLE + """
GROUP BY ALL
"""

# Per day and entry point: transactions, failures, unknown outcomes and failure share.
ENTRY_POINT_FAILURES_SQL = _BASE + """
SELECT v.processdate, v.type, v.entrypointname, count(*) AS traces,
       count(*) FILTER (WHERE v.processstate IS NOT NULL AND v.processstate <> 3) AS failed,
       count(*) FILTER (WHERE v.processstate IS NULL) AS unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE v.processstate IS NULL) > 0
            THEN (count(*) FILTER (WHERE v.processstate IS NOT NULL AND v.processstate <> 3))::DOUBLE
                 / (count(*) - count(*) FILTER (WHERE v.processstate IS NULL)) END AS failure_share
FROM validated v WHERE """ + _USABLE + """
GROUP BY ALL
"""

# Per day and entry point: exact distinct users and transactions.
ENTRY_POINT_USERS_SQL = _BASE + """
SELECT v.processdate, v.type, v.entrypointname, count(DISTINCT v.usercode) AS users, count(*) AS traces
FROM validated v WHERE """ + _USABLE + """
GROUP BY ALL
"""


_VALID_SPANS = """,
vt AS (SELECT * FROM validated WHERE reject_reason IS NULL),
vs AS (
  SELECT s.*, s.en - s.st AS incl, v.processdate, v.channelcode, v.processstate
  FROM tree_spans s JOIN vt v ON v.file_path = s.file_path AND v.line_no = s.line_no
),
vops AS (
  SELECT o.*, o.en - o.st AS d, s.ord, s.name AS servicename, s.processdate, s.channelcode, s.processstate
  FROM ops o JOIN vs s ON s.file_path = o.file_path AND s.line_no = o.line_no AND s.pos = o.pos
  WHERE o.executed
)
"""

# One row per executed query or POM of each span of a valid trace.
EXECUTED_OPERATION_ROWS_SQL = _BASE + _VALID_SPANS + """
SELECT file_path, line_no, ord AS span_order, servicename, kind AS type, CAST(op_index AS INTEGER) AS op_index,
       name, d AS duration, tables
FROM vops
"""

# Each span's time split into child calls, executed operations and its own code.
SPAN_COMPONENT_ROWS_SQL = _BASE + _VALID_SPANS + """,
kids AS (
  SELECT p.file_path, p.line_no, p.ord, CAST(coalesce(sum(c.incl), 0) AS BIGINT) AS k
  FROM vs p LEFT JOIN vs c ON c.file_path = p.file_path AND c.line_no = p.line_no AND c.par = p.ord
  GROUP BY ALL
),
opsum AS (SELECT file_path, line_no, ord, CAST(sum(d) AS BIGINT) AS d FROM vops GROUP BY ALL)
SELECT c.file_path, c.line_no, c.par AS span_order, p.name AS servicename, c.name, 3 AS type, c.incl AS duration
FROM vs c JOIN vs p ON p.file_path = c.file_path AND p.line_no = c.line_no AND p.ord = c.par
UNION ALL
SELECT file_path, line_no, ord, servicename, name, kind, d FROM vops
UNION ALL
SELECT s.file_path, s.line_no, s.ord, s.name, 'code', 6, s.incl - k.k - coalesce(o.d, 0)
FROM vs s JOIN kids k ON k.file_path = s.file_path AND k.line_no = s.line_no AND k.ord = s.ord
LEFT JOIN opsum o ON o.file_path = s.file_path AND o.line_no = s.line_no AND o.ord = s.ord
"""

# Daily time and count per channel, name and item type of spans and executed operations.
TIMED_ITEM_TOTALS_SQL = _BASE + _VALID_SPANS + """
SELECT channelcode, processdate, name, itemtype, CAST(sum(d) AS BIGINT) AS totalduration, count(*) AS callcount
FROM (
  SELECT channelcode, processdate, name, 3 AS itemtype, incl AS d FROM vs WHERE processstate = 3
  UNION ALL
  SELECT channelcode, processdate, name, kind, d FROM vops WHERE processstate = 3
) GROUP BY ALL
"""

# Per channel, day and service: total self time, total inclusive time and calls.
SERVICE_TIME_TOTALS_SQL = _BASE + _VALID_SPANS + """,
ok AS (SELECT * FROM vs WHERE processstate = 3),
kids AS (
  SELECT p.file_path, p.line_no, p.ord, CAST(coalesce(sum(c.incl), 0) AS BIGINT) AS k
  FROM ok p LEFT JOIN ok c ON c.file_path = p.file_path AND c.line_no = p.line_no AND c.par = p.ord
  GROUP BY ALL
)
SELECT s.channelcode, s.processdate, s.name, CAST(sum(s.incl - k.k) AS BIGINT) AS totalduration,
       CAST(sum(s.incl) AS BIGINT) AS totalinclusiveduration, count(*) AS callcount
FROM ok s JOIN kids k ON k.file_path = s.file_path AND k.line_no = s.line_no AND k.ord = s.ord
GROUP BY ALL
"""

# Per channel, day, query or POM name and kind: executions and total time.
OPERATION_TOTALS_SQL = _BASE + _VALID_SPANS + """
SELECT channelcode, processdate, name, CASE kind WHEN 4 THEN 'QUERY' ELSE 'POM' END AS itemtype,
       CAST(sum(d) AS BIGINT) AS totalduration, count(*) AS callcount
FROM vops WHERE processstate = 3 GROUP BY ALL
"""

# Time in spans served by a channel other than the entrance channel.
EXTERNAL_CHANNEL_TIME_SQL = _BASE + _VALID_SPANS + """
SELECT channelcode, processdate, name, channelid AS externalchannelcode,
       CAST(sum(incl) AS BIGINT) AS totalduration, count(*) AS callcount
FROM vs WHERE processstate = 3 AND channelid IS NOT NULL AND (channelcode IS NULL OR channelid <> channelcode)
GROUP BY ALL
"""

# Per day and service: calls, failed calls, unknown outcomes and failure share.
SERVICE_FAILURES_SQL = _BASE + """
SELECT v.processdate, s.name AS servicename, count(*) AS calls,
       count(*) FILTER (WHERE s.rc IS NOT NULL AND s.rc <> 0) AS failed,
       count(*) FILTER (WHERE s.rc IS NULL) AS unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE s.rc IS NULL) > 0
            THEN (count(*) FILTER (WHERE s.rc IS NOT NULL AND s.rc <> 0))::DOUBLE
                 / (count(*) - count(*) FILTER (WHERE s.rc IS NULL)) END AS failure_share
FROM tree_spans s JOIN validated v ON v.file_path = s.file_path AND v.line_no = s.line_no
WHERE """ + _USABLE + """
GROUP BY ALL
"""

# Per server instance, day and hour: transactions, busy time and spans.
SERVER_HOURLY_LOAD_SQL = _BASE + _VALID_SPANS + """
SELECT v.jvmid, v.processdate,
       CASE WHEN regexp_full_match(v.processtime, '[0-9]{6}') THEN CAST(substr(v.processtime, 1, 2) AS INTEGER) END AS hour,
       count(*) AS traces,
       CAST(sum((SELECT coalesce(sum(s.incl), 0) FROM vs s
                 WHERE s.file_path = v.file_path AND s.line_no = v.line_no AND s.par <= 1)) AS BIGINT) AS busy_ms,
       CAST(sum(v.n) AS BIGINT) AS spans
FROM vt v GROUP BY ALL
"""

# Per day and caller-callee pair: calls, total callee time and traces holding the edge.
CALL_EDGES_SQL = _BASE + _VALID_SPANS + """
SELECT c.processdate, p.name AS caller, c.name AS callee, count(*) AS calls,
       CAST(sum(c.incl) AS BIGINT) AS totalduration, count(DISTINCT (c.file_path, c.line_no)) AS traces
FROM vs c JOIN vs p ON p.file_path = c.file_path AND p.line_no = c.line_no AND p.ord = c.par
GROUP BY ALL
"""

# Per service, calls recorded as ending before they started.
SKEWED_CALLS_SQL = _BASE + _VALID_SPANS + """
SELECT name AS servicename, count(*) FILTER (WHERE incl < 0) AS skewed, count(*) AS spans,
       min(incl) FILTER (WHERE incl < 0) AS worst_ms, max(processdate) FILTER (WHERE incl < 0) AS last_seen
FROM vs GROUP BY name HAVING count(*) FILTER (WHERE incl < 0) > 0
"""

# Per day and service, calls whose direct children took longer than the call itself.
NEGATIVE_SELF_TIMES_SQL = _BASE + _VALID_SPANS + """,
st AS (
  SELECT p.processdate, p.name, p.incl - CAST(coalesce(sum(c.incl), 0) AS BIGINT) AS selftime
  FROM vs p LEFT JOIN vs c ON c.file_path = p.file_path AND c.line_no = p.line_no AND c.par = p.ord
  GROUP BY p.file_path, p.line_no, p.ord, p.processdate, p.name, p.incl
)
SELECT processdate, name AS servicename, count(*) FILTER (WHERE selftime < 0) AS negative, count(*) AS spans,
       CAST(sum(selftime) FILTER (WHERE selftime < 0) AS BIGINT) AS total_negative,
       (count(*) FILTER (WHERE selftime < 0))::DOUBLE / count(*) AS share
FROM st GROUP BY ALL HAVING count(*) FILTER (WHERE selftime < 0) > 0
"""

# Per database table and day: executions, time, distinct queries and services.
TABLE_TOUCHES_SQL = _BASE + _VALID_SPANS + """,
touches AS (
  SELECT DISTINCT file_path, line_no, ord, op_index, processdate, name, servicename, d, trim(t) AS tablename
  FROM (SELECT *, unnest(string_split(coalesce(tables, ''), ',')) AS t FROM vops WHERE kind = 4)
  WHERE trim(t) <> ''
)
SELECT processdate, tablename, count(*) AS executions, CAST(sum(d) AS BIGINT) AS totalduration,
       count(DISTINCT name) AS queries, count(DISTINCT servicename) AS services
FROM touches GROUP BY ALL
"""


_VALID = "v.reject_reason IS NULL"


def _lookup(table: str) -> str:
    return (f"(SELECT channelcode AS code, max(description) AS description FROM {table} "
            "WHERE channelcode IS NOT NULL GROUP BY channelcode)")


# Valid successful lines with their full-precision transaction ids.
SUCCESSFUL_LINES_SQL = _BASE + """
SELECT file_path, line_no, transactionid FROM validated v WHERE """ + _VALID + """ AND processstate = 3
"""

# Valid lines of channels 001 to 003 or 007, matched on the whole code.
CHANNEL_PATTERN_LINES_SQL = _BASE + """
SELECT file_path, line_no, channelcode FROM validated v
WHERE """ + _VALID + """ AND (regexp_full_match(channelcode, '00[1-3]') OR channelcode = '007')
"""

# Valid lines processed strictly between 09:00:00 and 18:00:00.
OFFICE_HOURS_LINES_SQL = _BASE + """
SELECT file_path, line_no, processtime FROM validated v
WHERE """ + _VALID + """ AND regexp_full_match(processtime, '[0-9]{6}')
  AND processtime > '090000' AND processtime < '180000'
"""

# Valid lines processed strictly between 09:30:00 and 10:10:00.
PEAK_WINDOW_LINES_SQL = _BASE + """
SELECT file_path, line_no, processdate, processtime FROM validated v
WHERE """ + _VALID + """ AND regexp_full_match(processtime, '[0-9]{6}')
  AND processtime > '093000' AND processtime < '101000'
"""

# Reporting day, month and hour bucket of every valid line.
DAY_MONTH_HOUR_SQL = _BASE + """
SELECT file_path, line_no, processdate, substr(processdate, 1, 6) || '01' AS monthdate,
       CASE WHEN regexp_full_match(processtime, '[0-9]{6}') THEN CAST(substr(processtime, 1, 2) AS INTEGER) * 10000 END
         AS processtime
FROM validated v WHERE """ + _VALID + """
"""

# Process-type, entry-type and platform names of every valid line.
TYPE_NAMES_SQL = _BASE + """
SELECT v.file_path, v.line_no, v.processtype,
       CASE v.processtype WHEN 0 THEN 'OLTP' WHEN 1 THEN 'BATCH' WHEN 2 THEN 'SFPROCESS' WHEN 3 THEN 'QUEUEDPROCESS'
         WHEN 4 THEN 'QUEUEDTRANSACTIONPROCESS' WHEN 5 THEN 'CONCURRENT' WHEN 6 THEN 'COREQUEUEREMOTE'
         WHEN 7 THEN 'COREQUEUE' END AS processtypename,
       CASE v.type WHEN 0 THEN 'SCREEN' WHEN 1 THEN 'BATCH' WHEN 2 THEN 'CHANNELTRX'
         WHEN 7 THEN 'OTHER' WHEN 9 THEN 'QUEUE' END AS entrytypename,
       CASE WHEN e.platformid = '1' THEN 'CORE' END AS platformname
FROM validated v LEFT JOIN tree_spans e ON e.file_path = v.file_path AND e.line_no = v.line_no AND e.ord = 2
WHERE """ + _VALID + """
"""

# Entry service and the two channel qualifiers of every usable line.
ENTRY_QUALIFIERS_SQL = _BASE + """
SELECT v.file_path, v.line_no, e.name AS entryservicename, v.exec, v.host,
       CASE WHEN v.type = 2 THEN v.exec END AS exec_for_durations,
       CASE WHEN v.type = 2 THEN v.host END AS host_for_durations
FROM validated v LEFT JOIN tree_spans e ON e.file_path = v.file_path AND e.line_no = v.line_no AND e.ord = 2
WHERE """ + _USABLE + """
"""

# Traces and spans per entrance channel with the channel's consolidated description.
CHANNEL_TRAFFIC_SQL = _BASE + """
SELECT v.channelcode, l.description, count(*) AS traces, CAST(sum(v.n) AS BIGINT) AS spans
FROM validated v LEFT JOIN """ + _lookup("channel_codes") + """ l ON l.code = v.channelcode
WHERE """ + _USABLE + """ GROUP BY ALL
"""

# Traces and successes per host process code with the host's consolidated description.
HOST_TRAFFIC_SQL = _BASE + """
SELECT v.host_raw AS hostcode, l.description, count(*) AS traces,
       count(*) FILTER (WHERE v.processstate = 3) AS successful
FROM validated v LEFT JOIN """ + _lookup("host_codes") + """ l ON l.code = v.host_raw
WHERE """ + _USABLE + """ GROUP BY ALL
"""

# Calls, time and calling services per executed query, with its consolidated description.
QUERY_USAGE_SQL = _BASE + _VALID_SPANS + """
SELECT o.name AS queryname, l.description, count(*) AS calls, CAST(sum(o.d) AS BIGINT) AS totalduration,
       count(DISTINCT o.servicename) AS services
FROM vops o LEFT JOIN """ + _lookup("sp_codes") + """ l ON l.code = o.name
WHERE o.kind = 4 GROUP BY ALL
"""

# Per channel and day: calls of each business module beside all calls.
MODULE_SHARES_SQL = _BASE + """,
calls AS (
  SELECT v.channelcode, v.processdate, l.description AS module, count(*) AS count
  FROM tree_spans s JOIN validated v ON v.file_path = s.file_path AND v.line_no = s.line_no
  LEFT JOIN """ + _lookup("module_codes") + """ l ON l.code = s.name
  WHERE """ + _USABLE + """ GROUP BY ALL
)
SELECT channelcode, processdate, module, 'SERVICE' AS itemtype, count,
       CAST(sum(count) OVER (PARTITION BY channelcode, processdate) AS BIGINT) AS totalcount
FROM calls
"""

# Every service called: first and last day, active days, calls, entry calls and module.
SERVICE_CATALOGUE_SQL = _BASE + """
SELECT s.name AS servicename, min(v.processdate) AS first_seen, max(v.processdate) AS last_seen,
       count(DISTINCT v.processdate) AS days, count(*) AS calls, count(*) FILTER (WHERE s.ord = 2) AS as_entry,
       any_value(l.description) AS module
FROM tree_spans s JOIN validated v ON v.file_path = s.file_path AND v.line_no = s.line_no
LEFT JOIN """ + _lookup("module_codes") + """ l ON l.code = s.name
WHERE """ + _USABLE + """ GROUP BY s.name
"""

# Latest use of each service, query, POM and table per channel.
LATEST_USE_SQL = _BASE + _VALID_SPANS + """
SELECT channelcode, itemname, itemtype, max(ts) AS accesstime FROM (
  SELECT channelcode, name AS itemname, 'SERVICE' AS itemtype, en AS ts FROM vs
  UNION ALL
  SELECT channelcode, name, CASE kind WHEN 4 THEN 'QUERY' ELSE 'POM' END, en FROM vops
  UNION ALL
  SELECT channelcode, trim(t), 'TABLE', en
  FROM (SELECT *, unnest(string_split(coalesce(tables, ''), ',')) AS t FROM vops WHERE kind = 4)
  WHERE trim(t) <> ''
) GROUP BY ALL
"""

# Per entry point, entry service, channel and day: successful transactions and their time.
ENTRY_POINT_TIMES_SQL = _BASE + _VALID_SPANS + """
SELECT v.channelcode, v.processdate, v.entrypointname AS name, v.type, e.name AS entryservicename,
       v.exec AS channelExecTrxName, v.host AS channelHostProcessCode,
       CAST(sum((SELECT coalesce(sum(s.incl), 0) FROM vs s
                 WHERE s.file_path = v.file_path AND s.line_no = v.line_no AND s.par <= 1)) AS BIGINT) AS totalduration,
       count(*) AS callcount
FROM vt v LEFT JOIN tree_spans e ON e.file_path = v.file_path AND e.line_no = v.line_no AND e.ord = 2
WHERE v.processstate = 3 GROUP BY ALL
"""

# Lines whose arrival folder day is after their header processing date.
LATE_LINES_SQL = _BASE + """,
late AS (
  SELECT split_part(v.file_path, '/', 1) AS platform, split_part(v.file_path, '/', 2) AS folder_day,
         v.processdate,
         date_diff('day', try_strptime(v.processdate, '%Y%m%d'),
                   try_strptime('20' || split_part(v.file_path, '/', 2), '%Y-%m-%d')) AS days_late,
         CASE WHEN regexp_full_match(v.processtime, '[0-9]{6}')
              THEN epoch_ms(l.received_at)
                   - (epoch_ms(try_strptime(v.processdate, '%Y%m%d'))
                      + CAST(substr(v.processtime, 1, 2) AS BIGINT) * 3600000
                      + CAST(substr(v.processtime, 3, 2) AS BIGINT) * 60000
                      + CAST(substr(v.processtime, 5, 2) AS BIGINT) * 1000)
         END AS delay
  FROM validated v JOIN trace_lines l ON l.file_path = v.file_path AND l.line_no = v.line_no
  WHERE """ + _USABLE + """
)
SELECT platform, folder_day, processdate, count(*) AS lines, CAST(max(days_late) AS INTEGER) AS days_late,
       max(delay) AS max_delay_ms
FROM late WHERE days_late > 0 GROUP BY ALL
"""

# Per day, the ten services with the most own-code time over all channels.
TOP_SELF_TIME_SERVICES_SQL = _BASE + _VALID_SPANS + """,
ok AS (SELECT * FROM vs WHERE processstate = 3),
st AS (
  SELECT p.processdate, p.name, p.incl - CAST(coalesce(sum(c.incl), 0) AS BIGINT) AS selftime
  FROM ok p LEFT JOIN ok c ON c.file_path = p.file_path AND c.line_no = p.line_no AND c.par = p.ord
  GROUP BY p.file_path, p.line_no, p.ord, p.processdate, p.name, p.incl
),
per AS (SELECT processdate, name, CAST(sum(selftime) AS BIGINT) AS total, count(*) AS calls FROM st GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY processdate ORDER BY total DESC, name) AS rank FROM per
)
SELECT processdate, CAST(rank AS INTEGER) AS rank, name AS servicename, total AS totalselftime, calls AS callcount
FROM ranked WHERE rank <= 10
"""

# Per day, the twenty slowest successful transactions, each distinct line text once.
SLOWEST_TRANSACTIONS_SQL = _BASE + _VALID_SPANS + """,
ok AS (
  SELECT v.*, l.value,
         (SELECT coalesce(sum(s.incl), 0) FROM vs s
           WHERE s.file_path = v.file_path AND s.line_no = v.line_no AND s.par <= 1) AS duration
  FROM vt v JOIN trace_lines l ON l.file_path = v.file_path AND l.line_no = v.line_no
  WHERE v.processstate = 3
),
firsts AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY value ORDER BY file_path, line_no) = 1
),
ranked AS (
  SELECT f.*, e.name AS entryservicename,
         row_number() OVER (PARTITION BY f.processdate ORDER BY f.duration DESC, f.transactionid NULLS FIRST,
                            f.file_path, f.line_no) AS rank
  FROM firsts f LEFT JOIN tree_spans e ON e.file_path = f.file_path AND e.line_no = f.line_no AND e.ord = 2
)
SELECT processdate, CAST(rank AS INTEGER) AS rank, transactionid, file_path, line_no, entrypointname, type,
       entryservicename, CAST(duration AS BIGINT) AS duration, CAST(n AS INTEGER) AS spans
FROM ranked WHERE rank <= 20
"""


def over_lines(sql: str, where: str) -> str:
    """``sql`` over only the lines of ``trace_lines`` that satisfy ``where``."""
    return sql.replace("FROM trace_lines /*lines*/", f"FROM trace_lines WHERE {where}", 1)


# Typed header fields and sizes of every line that is one JSON object of the right types.
PARSED_FIELDS_SQL = _BASE + """,
opcount AS (SELECT file_path, line_no, count(*) AS c FROM op_json GROUP BY ALL)
SELECT t.file_path, t.line_no, t.transactionid, t.channelcode, t.processdate, t.processtime,
       t.processstate, t.processtype,
       CASE WHEN t.has_services THEN CAST(json_array_length(t.j, '$.services') AS INTEGER) END AS span_count,
       CASE WHEN t.has_services THEN CAST(coalesce(o.c, 0) AS INTEGER) END AS operation_count
FROM typed t LEFT JOIN opcount o ON o.file_path = t.file_path AND o.line_no = t.line_no
"""

_SPAN_PATHS = """,
span_paths AS (
  SELECT p.file_path, p.line_no, p.processdate, s.name AS servicename, s.rc,
         replace(p.up_names, chr(1), '-') || '-' || p.label || coalesce('-' || p.exec, '') AS path
  FROM paths p JOIN tree_spans s ON s.file_path = p.file_path AND s.line_no = p.line_no AND s.ord = p.ord
  WHERE s.par > 0
)
"""

# Per day, the twenty most frequent (service, caller path) pairs over all channels and entry points.
TOP_CALLER_PATHS_SQL = _BASE + "," + _PATH_CTX + _SPAN_PATHS + """,
per AS (SELECT processdate, servicename, path, count(*) AS c FROM span_paths GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY processdate ORDER BY c DESC, servicename, path) AS rank,
         sum(c) OVER (PARTITION BY processdate) AS total
  FROM per
)
SELECT processdate, CAST(rank AS INTEGER) AS rank, servicename, path, c AS est_count,
       CAST(total AS BIGINT) AS total_spans
FROM ranked WHERE rank <= 20
"""

# Per day, service and caller path with failed calls: calls, failures and their share.
FAILING_PATHS_SQL = _BASE + "," + _PATH_CTX + _SPAN_PATHS + """
SELECT processdate, servicename, path, count(*) AS calls,
       count(*) FILTER (WHERE rc IS NOT NULL AND rc <> 0) AS failed,
       (count(*) FILTER (WHERE rc IS NOT NULL AND rc <> 0))::DOUBLE / count(*) AS failure_share
FROM span_paths GROUP BY ALL HAVING count(*) FILTER (WHERE rc IS NOT NULL AND rc <> 0) > 0
"""

# Per day and entry service: traces, deepest and mean depth, widest fan-out, most spans.
TREE_SHAPES_SQL = _BASE + """,
usable AS (SELECT * FROM validated v WHERE """ + _USABLE + """ AND n > 0),
depths AS (SELECT file_path, line_no, max(depth) AS d FROM walk GROUP BY ALL),
fan AS (SELECT file_path, line_no, par, count(*) AS c FROM tree_spans GROUP BY ALL),
widths AS (SELECT file_path, line_no, max(c) AS w FROM fan GROUP BY ALL),
entry AS (SELECT file_path, line_no, name FROM tree_spans WHERE ord = 2)
SELECT u.processdate, e.name AS entryservicename, count(*) AS traces, CAST(max(d.d) AS INTEGER) AS max_depth,
       avg(d.d)::DOUBLE AS avg_depth, CAST(max(w.w) AS INTEGER) AS max_width, CAST(max(u.n) AS INTEGER) AS max_spans
FROM usable u
JOIN depths d USING (file_path, line_no) JOIN widths w USING (file_path, line_no)
JOIN entry e USING (file_path, line_no)
GROUP BY ALL
"""

# Per service and Monday-start week: own-code time against the week before.
WEEKLY_SELF_TIME_SQL = _BASE + _VALID_SPANS + """,
ok AS (SELECT * FROM vs WHERE processstate = 3),
st AS (
  SELECT p.name, CAST(date_trunc('week', try_strptime(p.processdate, '%Y%m%d')) AS DATE) AS week,
         p.incl - CAST(coalesce(sum(c.incl), 0) AS BIGINT) AS selftime
  FROM ok p LEFT JOIN ok c ON c.file_path = p.file_path AND c.line_no = p.line_no AND c.par = p.ord
  GROUP BY p.file_path, p.line_no, p.ord, p.processdate, p.name, p.incl
),
per AS (SELECT name, week, CAST(sum(selftime) AS BIGINT) AS t, count(*) AS c FROM st GROUP BY ALL)
SELECT a.name AS servicename, strftime(a.week, '%Y%m%d') AS week_start, a.t AS totalselftime, a.c AS callcount,
       b.t AS prev_totalselftime, b.c AS prev_callcount,
       CASE WHEN b.t IS NOT NULL AND b.t::DOUBLE / b.c <> 0 THEN (a.t::DOUBLE / a.c) / (b.t::DOUBLE / b.c) - 1 END
         AS change
FROM per a LEFT JOIN per b ON b.name = a.name AND b.week = a.week - INTERVAL 7 DAY
"""

# Texts delivered on two or more lines: first copy, number of copies, last arrival and id.
REPEATED_TEXTS_SQL = """
WITH g AS (
  SELECT value, count(*) AS copies, max(received_at) AS last_received,
         arg_min(struct_pack(file_path := file_path, line_no := line_no), (received_at, file_path, line_no)) AS f
  FROM trace_lines GROUP BY value HAVING count(*) >= 2
)
SELECT f.file_path AS first_file_path, f.line_no AS first_line_no, copies, last_received,
       CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
            THEN json_extract_string(value, '$.header.transactionID') END AS transactionid
FROM g
"""

# Per user session: distinct line texts, users, entry points and the time span covered.
SESSION_SPANS_SQL = _BASE + """,
s AS (
  SELECT json_extract_string(v.j, '$.header.sessionId') AS sessionid, l.value, v.usercode, v.type,
         v.entrypointname, CASE WHEN v.processdate IS NOT NULL AND v.processtime IS NOT NULL
                                THEN v.processdate || v.processtime END AS ts
  FROM validated v JOIN trace_lines l ON l.file_path = v.file_path AND l.line_no = v.line_no
  WHERE """ + _USABLE + """
)
SELECT sessionid, count(DISTINCT value) AS traces, count(DISTINCT usercode) AS users,
       count(DISTINCT struct_pack(t := type, n := entrypointname)) AS entrypoints,
       min(ts) AS first_time, max(ts) AS last_time
FROM s WHERE sessionid IS NOT NULL AND sessionid <> '' GROUP BY sessionid
"""

# The trace store after merging every usable line by id: the latest delivery wins.
LATEST_DELIVERIES_SQL = """
WITH r AS (""" + "{reasons}" + """),
m AS (
  SELECT r.transactionid, l.file_path, l.line_no, l.received_at, r.reject_reason
  FROM r JOIN trace_lines l ON l.file_path = r.file_path AND l.line_no = r.line_no
  WHERE r.reject_reason IS DISTINCT FROM 'malformed_json' AND r.transactionid IS NOT NULL
)
SELECT transactionid,
       arg_max(file_path, (received_at, file_path, line_no)) AS file_path,
       arg_max(line_no, (received_at, file_path, line_no)) AS line_no,
       max(received_at) AS received_at,
       arg_max(reject_reason, (received_at, file_path, line_no)) AS reject_reason,
       count(*) AS versions
FROM m GROUP BY transactionid
"""

# Per service: distinct entry points, entry services, lines and channels depending on it.
SERVICE_DEPENDANTS_SQL = _BASE + """,
u AS (SELECT * FROM validated v WHERE """ + _USABLE + """),
per AS (
  SELECT DISTINCT s.name AS servicename, s.file_path, s.line_no FROM tree_spans s
  JOIN u ON u.file_path = s.file_path AND u.line_no = s.line_no
),
entry AS (SELECT file_path, line_no, name FROM tree_spans WHERE ord = 2)
SELECT p.servicename, count(DISTINCT struct_pack(t := u.type, n := u.entrypointname)) AS entrypoints,
       count(DISTINCT e.name) AS entryservices, count(*) AS traces, count(DISTINCT u.channelcode) AS channels
FROM per p JOIN u USING (file_path, line_no) LEFT JOIN entry e USING (file_path, line_no)
GROUP BY p.servicename
"""

# Caller chains with a row on 5 March 2024 and none in the seven days before.
NEW_PATHS_20240305_SQL = """
WITH ct AS (""" + "{call_trees}" + """)
SELECT channelcode, entrypointname, type, servicename, path, CAST(sum(count) AS BIGINT) AS count,
       '20240305' AS first_seen
FROM ct WHERE processdate = '20240305'
  AND NOT EXISTS (
    SELECT 1 FROM ct b WHERE b.processdate BETWEEN '20240227' AND '20240304'
      AND b.channelcode IS NOT DISTINCT FROM ct.channelcode
      AND b.entrypointname IS NOT DISTINCT FROM ct.entrypointname
      AND b.type IS NOT DISTINCT FROM ct.type AND b.servicename IS NOT DISTINCT FROM ct.servicename
      AND b.path IS NOT DISTINCT FROM ct.path)
GROUP BY ALL
"""

# Per entry point, calling service and table: executed queries touching it and the lines doing so.
TABLE_LINEAGE_SQL = _BASE + _VALID_SPANS + """,
touches AS (
  SELECT DISTINCT o.file_path, o.line_no, o.ord, o.op_index, v.type, v.entrypointname, o.servicename,
         trim(t) AS tablename
  FROM (SELECT *, unnest(string_split(coalesce(tables, ''), ',')) AS t FROM vops WHERE kind = 4) o
  JOIN vt v ON v.file_path = o.file_path AND v.line_no = o.line_no
  WHERE trim(t) <> ''
)
SELECT type, entrypointname, servicename, tablename, count(*) AS executions,
       count(DISTINCT (file_path, line_no)) AS traces
FROM touches GROUP BY ALL
"""

# Rejected lines with their reason and text, each once.
QUARANTINED_LINES_SQL = """
WITH r AS (""" + "{reasons}" + """)
SELECT r.file_path, r.line_no, r.reject_reason, l.value
FROM r JOIN trace_lines l ON l.file_path = r.file_path AND l.line_no = r.line_no
WHERE r.reject_reason IS NOT NULL
"""

# Every parseable line of the first (by id text) transaction delivered on two or more lines.
REPEATED_TRANSACTION_LINES_SQL = """
WITH r AS (""" + "{reasons}" + """),
ok AS (SELECT * FROM r WHERE reject_reason IS DISTINCT FROM 'malformed_json' AND transactionid IS NOT NULL),
pick AS (SELECT min(transactionid) AS tid FROM (
  SELECT transactionid FROM ok GROUP BY transactionid HAVING count(*) >= 2))
SELECT l.file_path, l.line_no, l.received_at, l.value
FROM ok JOIN pick ON ok.transactionid = pick.tid
JOIN trace_lines l ON l.file_path = ok.file_path AND l.line_no = ok.line_no
"""

LATEST_DELIVERIES_SQL = LATEST_DELIVERIES_SQL.replace("{reasons}", REJECT_REASONS_SQL)
QUARANTINED_LINES_SQL = QUARANTINED_LINES_SQL.replace("{reasons}", REJECT_REASONS_SQL)
REPEATED_TRANSACTION_LINES_SQL = REPEATED_TRANSACTION_LINES_SQL.replace("{reasons}", REJECT_REASONS_SQL)
NEW_PATHS_20240305_SQL = NEW_PATHS_20240305_SQL.replace("{call_trees}", CALL_TREE_COUNTS_SQL)

# Service details of the lines that arrived in the day folder 24-03-05 (what a rerun of that day keeps).
DAY_FOLDER_SERVICE_COMPONENT_TIMES_SQL = over_lines(
    SERVICE_COMPONENT_TIMES_SQL, "split_part(file_path, '/', 2) = '24-03-05'")


# Documents each monthly index receives from the four daily analyses.
INDEX_DOCUMENT_COUNTS_SQL = (
    "SELECT index_name, count(*) AS documents FROM ("
    + " UNION ALL ".join(
        f"SELECT '{name}_' || substr(processdate, 3, 4) || '{suffix}' AS index_name FROM ({sql})"
        for name, sql, suffix in (("calltrees", CALL_TREE_COUNTS_SQL, ""),
                                  ("dependencytrees", DEPENDENCY_TREE_COUNTS_SQL, ""),
                                  ("trxdetails", TRANSACTION_SELF_TIMES_SQL, ""),
                                  ("servicedetails", SERVICE_COMPONENT_TIMES_SQL, "_h")))
    + ") GROUP BY index_name"
)

# Per successful trace, the chain of last-finishing calls from the span with id 2 down.
LAST_FINISHING_CHAINS_SQL = _BASE + _VALID_SPANS + """,
ok AS (SELECT * FROM vs WHERE processstate = 3),
best AS (
  SELECT * FROM ok
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no, par ORDER BY en DESC, ord) = 1
),
chain AS (
  SELECT file_path, line_no, ord, name AS path, 0 AS hops, incl AS top_incl
  FROM ok WHERE ord = 2
  UNION ALL
  SELECT c.file_path, c.line_no, b.ord, c.path || '-' || b.name, c.hops + 1, c.top_incl
  FROM chain c JOIN best b ON b.file_path = c.file_path AND b.line_no = c.line_no AND b.par = c.ord
),
ends AS (
  SELECT * FROM chain QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY hops DESC) = 1
)
SELECT e.file_path, e.line_no, e.path, CAST(e.hops AS INTEGER) AS hops, s.name AS leaf,
       s.incl AS leaf_selftime, e.top_incl AS duration
FROM ends e JOIN ok s ON s.file_path = e.file_path AND s.line_no = e.line_no AND s.ord = e.ord
"""


# For every entry service, each service reachable along call edges, with the fewest hops
# (breadth-first: keyed recursion keeps one row per pair, and a pair is only added when new).
REACHABLE_SERVICES_SQL = _BASE + _VALID_SPANS + """,
edges AS (
  SELECT DISTINCT p.name AS caller, c.name AS callee
  FROM vs c JOIN vs p ON p.file_path = c.file_path AND p.line_no = c.line_no AND p.ord = c.par
),
entries AS (SELECT DISTINCT name AS entry FROM vs WHERE ord = 2),
reach(entry, svc, hops) USING KEY (entry, svc) AS (
  SELECT DISTINCT n.entry, e.callee, 1 FROM entries n JOIN edges e ON e.caller = n.entry
  UNION
  SELECT DISTINCT r.entry, e.callee, r.hops + 1
  FROM reach r JOIN edges e ON e.caller = r.svc
  WHERE NOT EXISTS (SELECT 1 FROM recurring.reach x WHERE x.entry = r.entry AND x.svc = e.callee)
)
SELECT entry AS entryservicename, svc AS servicename, CAST(hops AS INTEGER) AS hops FROM reach
"""


_ISO_RUN = "'2024-04-11T06:00:00+0000'"


def _iso_day(d: str, hhmmss: str = "'000000'") -> str:
    return (f"substr({d}, 1, 4) || '-' || substr({d}, 5, 2) || '-' || substr({d}, 7, 2) || 'T' || "
            f"substr({hhmmss}, 1, 2) || ':' || substr({hhmmss}, 3, 2) || ':' || substr({hhmmss}, 5, 2) || '+0000'")


_TYPE_NAME = ("CASE type WHEN 0 THEN 'SCREEN' WHEN 1 THEN 'BATCH' WHEN 2 THEN 'CHANNELTRX' "
              "WHEN 7 THEN 'OTHER' WHEN 9 THEN 'QUEUE' END")

_ENTRYPOINT_MAP = (
    "map_from_entries(list_filter(["
    f"struct_pack(k := 'type', v := {_TYPE_NAME}), "
    "struct_pack(k := 'screenCode', v := CASE WHEN type = 0 THEN entrypointname END), "
    "struct_pack(k := 'batchName', v := CASE WHEN type = 1 THEN entrypointname END), "
    "struct_pack(k := 'queueName', v := CASE WHEN type = 9 THEN entrypointname END), "
    "struct_pack(k := 'channelTrxName', v := CASE WHEN type = 2 THEN entrypointname END), "
    "struct_pack(k := 'channelHostProcessCode', v := CASE WHEN type = 2 THEN chost END), "
    "struct_pack(k := 'channelExecutingTrxName', v := CASE WHEN type = 2 THEN cexec END)"
    "], lambda e: e.v IS NOT NULL))"
)

_LEVEL_MAP = ("map_from_entries(list_transform(range(1, len(levels) + 1), "
              "lambda i: struct_pack(k := i::VARCHAR, v := levels[i])))")

# Search documents of the call-tree counts.
CALL_TREE_DOCUMENT_ROWS_SQL = _BASE + "," + _PATH_CTX + """,
rows AS (
  SELECT p.processdate, p.channelcode, p.entrypointname, p.type, p.exec AS cexec, p.host AS chost,
         s.name AS servicename,
         replace(p.up_names, chr(1), '-') || '-' || p.label || coalesce('-' || p.exec, '') AS path,
         list_concat(list_concat(string_split(p.up_names, chr(1)), [p.label]),
                     CASE WHEN p.exec IS NULL THEN []::VARCHAR[] ELSE [p.exec] END) AS lv
  FROM paths p JOIN tree_spans s ON s.file_path = p.file_path AND s.line_no = p.line_no AND s.ord = p.ord
  WHERE s.par > 0
),
g AS (
  SELECT processdate, channelcode, entrypointname, type, cexec, chost, servicename, path,
         count(*) AS count, min(lv) AS levels
  FROM rows GROUP BY ALL
)
SELECT """ + _ISO_RUN + """ AS executiontime, '*' AS platform, channelcode, """ + _iso_day("processdate") + """ AS processdate,
       entrypointname, """ + _ENTRYPOINT_MAP + """ AS entrypoint, servicename AS itemname, 'SERVICE' AS itemtype,
       """ + _LEVEL_MAP + """ AS level, count
FROM g
"""

# Search documents of the dependency-tree counts.
DEPENDENCY_DOCUMENT_ROWS_SQL = _BASE + "," + _PATH_CTX + """,
entry AS (SELECT file_path, line_no, name AS entryservice FROM tree_spans WHERE ord = 2),
rows AS (
  SELECT p.processdate, p.channelcode, p.entrypointname, p.type, p.exec AS cexec, p.host AS chost,
         e.entryservice AS servicename, p.label || '-' || replace(p.down_names, chr(1), '-') AS path,
         list_concat([p.label], string_split(p.down_names, chr(1))) AS lv
  FROM paths p
  JOIN tree_spans s ON s.file_path = p.file_path AND s.line_no = p.line_no AND s.ord = p.ord
  JOIN entry e ON e.file_path = p.file_path AND e.line_no = p.line_no
  WHERE s.par > 0 AND NOT EXISTS (
    SELECT 1 FROM tree_spans c WHERE c.file_path = s.file_path AND c.line_no = s.line_no AND c.par = s.ord)
),
g AS (
  SELECT processdate, channelcode, entrypointname, type, cexec, chost, servicename, path,
         count(*) AS count, min(lv) AS levels
  FROM rows GROUP BY ALL
)
SELECT """ + _ISO_RUN + """ AS executiontime, '*' AS platform, channelcode, """ + _iso_day("processdate") + """ AS processdate,
       entrypointname, """ + _ENTRYPOINT_MAP + """ AS entrypoint, servicename, """ + _LEVEL_MAP + """ AS level, count
FROM g
"""

# Search documents of the transaction details (zero totals shown as 1).
TRANSACTION_DOCUMENT_ROWS_SQL = """
WITH r AS (""" + TRANSACTION_SELF_TIMES_SQL + """)
SELECT """ + _ISO_RUN + """ AS executiontime, platform, channelcode, """ + _iso_day("processdate") + """ AS processdate,
       entrypointname, """ + _ENTRYPOINT_MAP.replace("chost", "channelHostProcessCode").replace("cexec", "channelExecTrxName") + """ AS entrypoint,
       entryservicename, name, CASE WHEN totalduration = 0 THEN 1 ELSE totalduration END AS totalduration, callcount
FROM r
"""

# Search documents of the hourly service details (hour-precise times, type names, zero totals as 1).
SERVICE_DOCUMENT_ROWS_SQL = """
WITH r AS (""" + SERVICE_COMPONENT_TIMES_SQL + """)
SELECT """ + _ISO_RUN + """ AS executiontime, platform, channelcode,
       """ + _iso_day("processdate", "lpad(CAST(coalesce(processtime, 0) AS VARCHAR), 6, '0')") + """ AS processdate,
       servicename, name,
       CASE type WHEN 3 THEN 'SERVICE' WHEN 4 THEN 'QUERY' WHEN 5 THEN 'POM' WHEN 6 THEN 'CODE' END AS itemtype,
       CASE WHEN totalduration = 0 THEN 1 ELSE totalduration END AS totalduration, callcount, processtime
FROM r
"""

# Per day, caller chains of successful transactions ranked by the 95th percentile of their call time.
SLOW_CHAINS_SQL = _BASE + "," + _PATH_CTX + _VALID_SPANS + """,
timed AS (
  SELECT p.file_path, p.line_no, p.ord, p.incl, p.incl - CAST(coalesce(sum(c.incl), 0) AS BIGINT) AS selftime
  FROM vs p LEFT JOIN vs c ON c.file_path = p.file_path AND c.line_no = p.line_no AND c.par = p.ord
  WHERE p.processstate = 3 AND p.par > 0
  GROUP BY p.file_path, p.line_no, p.ord, p.incl
),
chains AS (
  SELECT p.processdate, s.name AS servicename, t.incl, t.selftime,
         replace(p.up_names, chr(1), '-') || '-' || p.label || coalesce('-' || p.exec, '') AS path
  FROM timed t
  JOIN paths p ON p.file_path = t.file_path AND p.line_no = t.line_no AND p.ord = t.ord
  JOIN tree_spans s ON s.file_path = t.file_path AND s.line_no = t.line_no AND s.ord = t.ord
),
per AS (
  SELECT processdate, servicename, path, count(*) AS calls,
         list_sort(list(incl))[(count(*) * 19 + 19) // 20] AS p95,
         list_sort(list(selftime))[(count(*) * 19 + 19) // 20] AS p95_selftime
  FROM chains GROUP BY processdate, servicename, path
)
SELECT processdate, rank() OVER (PARTITION BY processdate ORDER BY p95 DESC) AS rank,
       servicename, path, calls, p95, p95_selftime
FROM per
"""

# Per channel and day, each entry point's share of the transactions.
CHANNEL_MIX_SQL = _BASE + """,
per AS (
  SELECT v.processdate, v.channelcode, v.type, v.entrypointname, count(*) AS traces
  FROM validated v WHERE """ + _USABLE + """
  GROUP BY ALL
)
SELECT *, CAST(sum(traces) OVER w AS BIGINT) AS channel_traces, traces / sum(traces) OVER w AS share
FROM per WINDOW w AS (PARTITION BY processdate, channelcode)
"""
