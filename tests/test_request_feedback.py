"""What callers learn about their requests, against the serial model and by hand-made bodies.
All hand-made records here are made up for the test."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirelake.functions.json_text import parts
from hirelake.operators.ingest import plan_ingest
from hirelake.plans import ingest
from hirelake.session import new_run_dir
from hirelake.sources.tables import HiringData
from serial_model import FIELDS, run, unstorable


def modelled(spark, requests, tables):
    rows = [tuple(r) for r in requests.select("request_id", "table_name", "body").collect()]
    ids = {t: {r["id"] for r in df.select("id").collect()} for t, df in tables.items()}
    return *run(rows, ids)[:2], {r: t for r, t, _ in rows}, ids


def causes(records, outcomes, table_of, ids):
    """The causes of all failures by a replay, one request at a time."""
    holder = {(t, i): None for t, own in ids.items() for i in own}
    valid, want = {}, set()
    for (rid, pos), (_, error, record) in records.items():
        if error is None:
            valid.setdefault(rid, []).append((pos, record, None if isinstance(record["id"], bool) else record["id"]))
    for rid in sorted(r for r, o in outcomes.items() if o[1] is not None):
        table, own = table_of[rid], valid.get(rid, [])
        if outcomes[rid][1]:
            holder.update({(table, i): rid for _, _, i in own})
            continue
        times = Counter(i for _, _, i in own)
        for pos, record, i in own:
            shown = i if i is not None and abs(i) < 2 ** 63 else None
            found = [("unfit_value", None)] if unstorable(record, table) else []
            if i is not None and times[i] > 1:
                found.append(("repeated_in_request", None))
            if i is not None and (table, i) in holder:
                found.append(("taken", holder[table, i]))
            want |= {(rid, table, pos, cause, shown, by) for cause, by in found}
    return want


def response(outcome, rejects):
    status, accepted, *_ = outcome
    if status == 200:
        listed = [{**record, "error": error} for _, error, record in rejects]
        return 200, {"message": "Batch processed successfully", "failed_transactions": listed}, [pos for pos, *_ in rejects]
    message = "Invalid request format" if accepted is None else "Error while inserting valid format transactions"
    return 400, {"message": message}, []


def check_responses(rows, records, outcomes):
    rejects = {}
    for (rid, pos), (_, error, record) in sorted(records.items(), key=lambda r: r[0]):
        if error:
            rejects.setdefault(rid, []).append((pos, error, record))
    got = {}
    for r in rows:
        body = json.loads(r["body"])
        body["message"] = body["message"].split(":")[0]
        got[r["request_id"]] = r["status_code"], body, r["failed_positions"]
    assert got == {rid: response(o, rejects.get(rid, [])) for rid, o in outcomes.items()}


def test_responses_and_causes_equal_a_serial_replay(spark, data_dir):
    data = HiringData(spark, data_dir)
    records, outcomes, table_of, ids = modelled(spark, data.insert_requests, {t: getattr(data, t) for t in FIELDS})
    check_responses(ingest.request_responses(spark, data_dir).collect(), records, outcomes)
    got = [tuple(r) for r in ingest.request_failure_causes(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == causes(records, outcomes, table_of, ids)
    assert {r[0] for r in got} == {rid for rid, o in outcomes.items() if o[1] is False}


BODIES = [
    '[{"id":1,"department":5,"x":0.12345678901234567890123,"error":"mine"},{"id":2,"department":"a"}]',
    '[{"id":"q","big":%s,"far":1e400,"id":"r","note":"a \\"}],[{ b","in":{"k":[1.50,2E+3],"k":null}}, 5, {"id":3,"department":"b"}]' % ("9" * 60),
    '[{"id":4,"department":"x"},{"id":3,"department":"y"},{"id":2,"department":"y"}]',
    '[{"id":true,"department":"x"},{"id":1,"department":"y"},{"id":1,"department":"z"}]',
    '[{"id":%s,"department":"x"},{"id":%s,"department":"y"},{"id":%s1,"department":"y"}]' % (("7" * 50,) * 3),
    '[{"id":99999999999,"department":"x"},{"id":99999999999,"department":"x"}]',
    '[{"id":9,"department":"x"}]', '[{"id":4,"department":"x"}]', '[{"id":4,"department":"again"}]', "[1e5", None, "[]", '{"id": 0.5 }',
]


def test_values_and_keys_stay_as_sent(spark):
    rows = [(i, "departments", b) for i, b in enumerate(BODIES, 1)]
    requests = spark.createDataFrame(rows, "request_id long, table_name string, body string")
    tables = {"departments": spark.createDataFrame([(9, "given")], "id int, department string")}
    records, outcomes, table_of, ids = modelled(spark, requests, tables)
    plan = plan_ingest(requests, tables, new_run_dir(spark, "feedback"))
    responses = plan.responses().collect()
    check_responses(responses, records, outcomes)
    bodies = {r["request_id"]: r["body"] for r in responses}
    assert "0.12345678901234567890123" in bodies[1] and "1e400" in bodies[2] and "9" * 60 in bodies[2]
    found = {tuple(r) for r in plan.failure_causes(tables).collect()}
    assert found == causes(records, outcomes, table_of, ids)
    assert {r[3:] for r in found if r[0] == 3} == {("taken", 3, 2), ("taken", 2, 1)}
    logged = {(r["request_id"], r["pos"]): r["record"] for r in plan.rejects().collect()}
    assert "0.12345678901234567890123" in logged[1, 0] and "1e400" in logged[2, 0]


@pytest.mark.parametrize("text, want", [
    (' [ 1.0 , "a,\\"]" , {"b" : [1, 2]} ] ', ["1.0", '"a,\\"]"', '{"b" : [1, 2]}']), ("[]", []),
    ('{"a":1, "a" : null}', ['"a"', "1", '"a"', "null"]), ("{ }", [])])
def test_parts_of_json_text(text, want):
    assert parts(text) == want
