"""The ingest jobs agree with a serial plain-Python model of the same rules."""

import json

import pytest

from hirelake.plans import ingest
from hirelake.sources.tables import HiringData
from serial_model import FIELDS, run, wallclock


@pytest.fixture(scope="module")
def model(spark, data_dir):
    d = HiringData(spark, data_dir)
    reqs = [(r["request_id"], r["table_name"], r["body"]) for r in d.insert_requests.collect()]
    ids = {t: {r["id"] for r in getattr(d, t).select("id").collect()} for t in FIELDS}
    return run(reqs, ids)


@pytest.fixture(scope="module")
def request_tables(spark, data_dir):
    return {r["request_id"]: r["table_name"]
            for r in HiringData(spark, data_dir).insert_requests.select("request_id", "table_name").collect()}


@pytest.mark.parametrize("table", ["employees", "departments", "jobs"])
def test_validation_per_table(spark, data_dir, model, request_tables, table):
    records, _, _ = model
    fn = getattr(ingest, f"validate_{table[:-1]}_records")
    got = {(r["request_id"], r["pos"]): r["error"] for r in fn(spark, data_dir).collect()}
    want = {k: v[1] for k, v in records.items() if request_tables[k[0]] == table}
    assert got == want


def test_outcomes(spark, data_dir, model):
    _, outcomes, _ = model
    got = {r["request_id"]: (r["status"], r["inserted"], r["rejected"], r["skipped"], r["message"])
           for r in ingest.request_outcomes(spark, data_dir).collect()}
    assert {k: v[:4] for k, v in got.items()} == {k: (s, i, rj, sk) for k, (s, _, i, rj, sk) in outcomes.items()}
    for rid, (status, accepted, *_rest) in outcomes.items():
        message = got[rid][4]
        if status == 200:
            assert message == "Batch processed successfully"
        elif accepted is None:
            assert message == "Invalid request format"
        else:
            assert message.startswith("Error while inserting valid format transactions")


def test_decisions(spark, data_dir, model):
    _, outcomes, _ = model
    got = {r["request_id"]: r["accepted"] for r in ingest.resolve_request_conflicts(spark, data_dir).collect()}
    assert got == {k: v[1] for k, v in outcomes.items() if v[1] is not None}


def test_rejects(spark, data_dir, model):
    records, _, _ = model
    got = {(r["request_id"], r["pos"]): (r["field"], r["error"], json.loads(r["record"]))
           for r in ingest.request_rejects(spark, data_dir).collect()}
    want = {k: v for k, v in records.items() if v[1] is not None}
    assert got == want


def test_employees_after_ingest(spark, data_dir, model):
    _, _, inserted = model
    before = HiringData(spark, data_dir).employees.count()
    after = ingest.ingest_employee_requests(spark, data_dir)
    assert after.count() == before + len(inserted["employees"])
    got = {r["id"]: tuple(r) for r in after.collect()}
    for rec in inserted["employees"]:
        assert got[rec["id"]] == (rec["id"], rec["name"], wallclock(rec["datetime"]),
                                  rec["department_id"], rec["job_id"])


@pytest.mark.parametrize("table", ["departments", "jobs"])
def test_dimensions_after_ingest(spark, data_dir, model, table):
    _, _, inserted = model
    given = {tuple(r) for r in getattr(HiringData(spark, data_dir), table).collect()}
    want = given | {(r["id"], r[FIELDS[table][1][0]]) for r in inserted[table]}
    got = {tuple(r) for r in getattr(ingest, f"ingest_{table[:-1]}_requests")(spark, data_dir).collect()}
    assert got == want


def test_key_conflicts(spark, data_dir, model, request_tables):
    records, _, _ = model
    table_ids = {r["id"] for r in HiringData(spark, data_dir).employees.select("id").collect()}
    valid = {}
    for (rid, _pos), (_f, err, rec) in records.items():
        if err is None and request_tables[rid] == "employees":
            valid.setdefault(rid, []).append(int(rec["id"]))
    want = set()
    for rid, ids in valid.items():
        want |= {(rid, i, "repeated_in_request") for i in ids if ids.count(i) > 1}
        want |= {(rid, i, "in_table") for i in ids if i in table_ids}
    got = {tuple(r) for r in ingest.employee_key_conflicts(spark, data_dir).collect()}
    assert got == want


def test_request_sizes_and_hourly_volume(spark, data_dir):
    from serial_model import decode
    reqs = HiringData(spark, data_dir).insert_requests.collect()
    sizes = {}
    for r in reqs:
        elements = decode(r["body"])
        sizes[r["request_id"]] = None if elements is None else len(elements)
    got = {r["request_id"]: (r["valid_body"], r["elements"], r["out_of_bounds"])
           for r in ingest.request_size_profile(spark, data_dir).collect()}
    assert got == {k: (v is not None, v, None if v is None else (v == 0 or v > 1000)) for k, v in sizes.items()}
    hours = {}
    for r in reqs:
        h = r["received_at"].replace(minute=0, second=0, microsecond=0)
        d = hours.setdefault(h, {"rows": 0, "ids": set()})
        d["rows"] += 1
        d["ids"].add(r["request_id"])
    want = {h: (d["rows"], len(d["ids"]), sum(sizes[i] or 0 for i in d["ids"]),
                sum(1 for i in d["ids"] if sizes[i] is None)) for h, d in hours.items()}
    got = {r["hour"]: (r["deliveries"], r["requests"], r["elements"], r["invalid_bodies"])
           for r in ingest.request_volume_by_hour(spark, data_dir).collect()}
    assert got == want
