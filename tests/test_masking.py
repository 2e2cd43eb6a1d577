"""Copies without personal data: what is replaced, what is left, and the same results."""

import hashlib
import json
import os

from tests import bruteforce as B
from tests.conftest import make_lines
from tests.test_delivery import trace
from tracescope.operators.validate import parse_traces
from tracescope.plans import masking
from tracescope.sources.trace_lines import read_trace_files

SECRET = "for the test"
PERSONAL = ("userCode", "sessionId", "clientIp")


def _name(text):
    return hashlib.sha256((SECRET + text).encode()).hexdigest()[:16] if text else text


def _known(record):
    """A record without nulls, free text and unknown fields."""
    fields = B.INT_FIELDS | B.LONG_FIELDS | B.BOOL_FIELDS | set(masking.PERSONAL) | set(
        "header services queries poms serviceName queryName pomName tables channelId platformId environment transactionID "
        "entranceChannelCode processDate processTime screenCode batchName queueName channelTrxName channelExecTrxName "
        "channelHostProcessCode aygKodu jvmID pageInstanceId correlationId channelCode".split())
    if isinstance(record, list):
        return [_known(r) for r in record]
    if isinstance(record, dict):
        return {k: _known(v) for k, v in record.items() if k in fields and v is not None}
    return record


def test_numbers_unknown_fields_and_missing_headers(spark):
    # Made-up people.
    long_id = 12345678901234567890123456
    values = [trace(transactionID=long_id, userCode="Ayşe ", sessionId="", clientIp=None, nickname="Ayşe", channelCode=7),
              trace(userCode=17), '{"services": []}', '{"header": {"userCode": "x"}}', "Ayşe"]
    got = [(r, json.loads(r.value)) for r in masking.pseudonymise(make_lines(spark, values), SECRET).orderBy("line_no").collect()]
    assert len(got) == 4 and "Ay" not in got[0][0].value
    header = got[0][1]["header"]
    assert (header["transactionID"], header["userCode"], header["sessionId"], header["channelCode"]) == (
        long_id, _name("Ayşe "), "", 7) and header.get("clientIp") is None
    assert got[1][0].usercode == got[1][1]["header"]["userCode"] == _name("17")
    assert got[2][1] == {"services": []} and got[3][1] == {"header": {"userCode": _name("x")}}
