"""Sources: JSON-lines session exports and the ledger store round trip."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from callscope.functions import timeparse as T
from callscope.operators import sessions as S
from callscope.sources.tables import read_table


def test_json_lines_sessions(spark):
    folder = tempfile.mkdtemp(prefix="json-src-")
    # Made-up exported documents: an object-valued created_at, a numeric duration,
    # a missing sub-document and a repeated document.
    docs = [
        {"session_id": "a1", "tenant": "t", "execution_id": "e", "created_at": {"$date": "2026-03-01T04:12:33.120Z"},
         "call_info": {"StartTime": "2026-03-01 09:42:33", "Duration": 12.7, "AnswerTime": "x", "CallStatus": "completed"},
         "model_data": {"disposition_code": "PTP", "language_detected": "Hindi"}},
        {"session_id": "a2", "tenant": "t", "execution_id": "e", "created_at": "2026-03-01T05:00:00Z",
         "call_info": {"StartTime": "bad", "Duration": "40"}, "user_info": {"row": {"STATE": "pune"}}},
    ]
    with open(os.path.join(folder, "call_sessions.json"), "w") as fh:
        for d in docs + docs[:1]:
            fh.write(json.dumps(d) + "\n")
    flat = S.scan_sessions(read_table(spark, folder, "call_sessions", fmt="json"))
    got = {r.session_id: r for r in flat.select(
        "session_id", "created_at", "duration", "state",
        F.date_format(T.utc_wall_clock(T.parse_created_at(F.col("created_at"))),
                      "yyyy-MM-dd HH:mm:ss.SSS").alias("ts")).collect()}
    assert len(got) == 2
    assert got["a1"].ts == "2026-03-01 04:12:33.120"
    assert got["a1"].duration == "12.7" and got["a2"].state == "pune"
    assert got["a1"].state is None


def test_billing_document_file(spark, sf001):
    import glob

    from callscope.plans import billing_queries as BQ
    from callscope.plans.common import BILLING_RUN_AT, Tables
    t = Tables(spark, sf001)
    out = os.path.join(tempfile.mkdtemp(prefix="billing-doc-"), "billing.json")
    BQ.billing_document_of(t, t.ledger_snapshot, BILLING_RUN_AT, out)
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    doc = json.loads(open(files[0]).read())
    ordinals = {r.tenant: r.ordinal for r in t.tenants.collect()}
    dbs = [c["db"] for c in doc["companies"]]
    assert dbs == sorted(ordinals, key=ordinals.get)
    # Null dates are written as nulls, not omitted.
    assert all("latest_sms_date" in c and "latest_call_date" in c for c in doc["companies"])
    assert list(doc["period_meta"])[:3] == ["today", "this_week", "last_week"]
    assert doc["last_updated"] == "2026-03-31 16:30 UTC" and doc["reference_date"] == "2026-03-31"
    assert doc["fiscal_year"]["this_year_label"] == "Apr 2025 – Mar 2026"


def test_dashboard_document_file(spark, odd):
    import glob

    from callscope.plans import dashboard_queries as DQ
    out = os.path.join(tempfile.mkdtemp(prefix="dash-doc-"), "dashboard.json")
    DQ.dashboard_rebuild_job(spark, odd, out_dir=out)
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    raw = open(files[0], encoding="utf-8").read()
    doc = json.loads(raw)
    assert doc["last_updated"] == "2026-04-01 00:00:00 IST"
    names = [c["name"] for c in doc["company"]]
    assert names == sorted(names)
    dates = [d["d"] for d in doc["date"]]
    assert len(dates) == len(set(dates))
    texts = [x["name"] for x in doc["language"]] + list(doc["compDateData"])
    non_ascii = [x for x in texts if any(ord(ch) > 127 for ch in x)]
    assert all(x in raw for x in non_ascii)
