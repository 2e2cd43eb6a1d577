"""Fixed input schemas.

Traces are always read with this explicit schema: inference would be slow on
large inputs and would silently accept mistyped fields that validation must
reject.  Every field is nullable; absent fields parse as NULL.
"""

from pyspark.sql import types as T

QUERY = T.StructType([
    T.StructField("queryName", T.StringType()),
    T.StructField("isExecuted", T.BooleanType()),
    T.StructField("startTime", T.LongType()),
    T.StructField("endTime", T.LongType()),
    T.StructField("tables", T.StringType()),
    T.StructField("order", T.IntegerType()),
    T.StructField("parent", T.IntegerType()),
    T.StructField("type", T.IntegerType()),
])

POM = T.StructType([
    T.StructField("pomName", T.StringType()),
    T.StructField("isExecuted", T.BooleanType()),
    T.StructField("startTime", T.LongType()),
    T.StructField("endTime", T.LongType()),
])

SPAN = T.StructType([
    T.StructField("serviceName", T.StringType()),
    T.StructField("order", T.IntegerType()),
    T.StructField("parent", T.IntegerType()),
    T.StructField("startTime", T.LongType()),
    T.StructField("endTime", T.LongType()),
    T.StructField("queries", T.ArrayType(QUERY)),
    T.StructField("poms", T.ArrayType(POM)),
    T.StructField("returnCode", T.IntegerType()),
    T.StructField("channelId", T.StringType()),
    T.StructField("platformId", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("environment", T.StringType()),
    T.StructField("additionalInfos", T.MapType(T.StringType(), T.StringType())),
    T.StructField("referenceData", T.StringType()),
])

HEADER = T.StructType([
    T.StructField("transactionID", T.StringType()),
    T.StructField("entranceChannelCode", T.StringType()),
    T.StructField("processDate", T.StringType()),
    T.StructField("processTime", T.StringType()),
    T.StructField("processState", T.IntegerType()),
    T.StructField("processType", T.IntegerType()),
    T.StructField("screenCode", T.StringType()),
    T.StructField("batchName", T.StringType()),
    T.StructField("queueName", T.StringType()),
    T.StructField("channelTrxName", T.StringType()),
    T.StructField("channelExecTrxName", T.StringType()),
    T.StructField("channelHostProcessCode", T.StringType()),
    T.StructField("aygKodu", T.StringType()),
    T.StructField("transactionState", T.IntegerType()),
    T.StructField("jvmID", T.StringType()),
    T.StructField("pageInstanceId", T.StringType()),
    T.StructField("correlationId", T.StringType()),
    T.StructField("channelCode", T.StringType()),
    T.StructField("userCode", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("sessionId", T.StringType()),
    T.StructField("clientIp", T.StringType()),
])

TRACE = T.StructType([
    T.StructField("header", HEADER),
    T.StructField("services", T.ArrayType(SPAN)),
])

# Fields that hold text, wherever they stand.
TEXT_FIELDS = sorted({f.name for s in (QUERY, POM, SPAN, HEADER) for f in s if isinstance(f.dataType, T.StringType)})

# The raw line table as the shipper lands it.
TRACE_LINES = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("value", T.StringType(), False),
])

LOOKUP = T.StructType([
    T.StructField("channelcode", T.StringType()),
    T.StructField("description", T.StringType()),
])

# Column holding the raw text of a line that failed to parse.
CORRUPT = "_corrupt"

# A line is parsed inside a one-element array wrapped in an object:
# {"t": [<line>]}.  The array makes any text after the trace object a syntax
# error, and the wrapping object lets the parser report type errors of any
# nested field through the corrupt-record column.
WRAPPED = T.StructType([
    T.StructField("t", T.ArrayType(TRACE)),
    T.StructField(CORRUPT, T.StringType()),
])
