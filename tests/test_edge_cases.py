"""Edge cases on small rows built here; names and records are made up for the tests."""

import datetime as dt
import json
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirelake.operators import migration as M
from hirelake.operators import reports as R
from hirelake.operators import snapshots as S
from hirelake.operators.ingest import plan_ingest
from hirelake.session import new_run_dir
from hirelake.specs import DEPARTMENTS, EMPLOYEES, JOBS
from hirelake.warehouse import Warehouse
from serial_model import run as serial_run

EMP = "id BIGINT, name STRING, datetime TIMESTAMP_NTZ, department_id INT, job_id INT"


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def report_tables(spark):
    departments = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D")], "id INT, department STRING")
    jobs = spark.createDataFrame([(1, "X"), (2, "X"), (3, "Y")], "id INT, job STRING")
    rows = [(1, "2021-01-01 00:00:00", 1, 1), (2, "2021-03-31 23:59:59", 1, 2), (3, "2021-04-01 00:00:00", 1, 3),
            (4, "2021-12-31 23:59:59", 2, 1), (5, "2021-07-01 00:00:00", 2, 999), (6, "2021-07-01 00:00:00", 3, None),
            (7, "2021-07-01 00:00:00", 99, 1), (8, "2022-01-01 00:00:00", 4, 1), (9, None, 4, 1)]
    employees = spark.createDataFrame([(i, "Ana Ruiz", ts(t), d, j) for i, t, d, j in rows], EMP)
    return employees, departments, jobs


def test_quarterly_report_edges(report_tables):
    e, d, j = report_tables
    got = [tuple(r) for r in R.hires_by_quarter(e, d, j, 2021).collect()]
    assert got == [("A", "X", 2, 0, 0, 0), ("A", "Y", 0, 1, 0, 0), ("B", "X", 0, 0, 0, 1)]


def test_above_mean_edges(report_tables):
    e, d, _ = report_tables
    assert [tuple(r) for r in R.departments_above_mean(e, d, 2021).collect()] == [(1, "A", 3)]
    mean = R.department_hire_mean(e, d, 2021).first()
    assert (mean["departments"], mean["hires"], mean["mean_employee_count"]) == (3, 6, 2.0)


def test_no_hires_in_year(report_tables):
    e, d, j = report_tables
    assert R.departments_above_mean(e, d, 1990).count() == 0
    mean = R.department_hire_mean(e, d, 1990).first()
    assert (mean["departments"], mean["hires"], mean["mean_employee_count"]) == (0, 0, None)
    stats = R.quarter_statistics(R.hires_by_quarter(e, d, j, 1990, ordered=False)).collect()
    assert len(stats) == 4 and all(r["count"] == 0 and r["mean"] is None for r in stats)


def test_orphans_keep_null_group(report_tables):
    e, d, _ = report_tables
    got = {(r["department_id"], r["year"]): r["count"] for r in R.orphan_keys(e, d, "department_id").collect()}
    assert got == {(99, 2021): 1}
    e2 = e.unionByName(e.limit(1).withColumn("id", F.lit(10).cast("bigint")).withColumn("department_id", F.lit(None).cast("int")))
    got2 = {(r["department_id"], r["year"]) for r in R.orphan_keys(e2, d, "department_id").collect()}
    assert (None, 2021) in got2


# ---------------------------------------------------------------- ingest records

VALID = {"id": 1, "name": "Ana Ruiz", "datetime": "2021-05-06T07:08:09Z", "department_id": 1, "job_id": 1}


def variant(**changes):
    rec = dict(VALID)
    for k, v in changes.items():
        if v is KeyError:
            rec.pop(k)
        else:
            rec[k] = v
    return rec


RECORD_CASES = [
    (variant(extra="x"), None),
    (variant(department_id=99), None),
    (variant(job_id=KeyError), "Missing field or fields incorrect"),
    ({("ID" if k == "id" else k): v for k, v in VALID.items()}, "Missing field or fields incorrect"),
    (variant(id="1"), "Problem with data type"),
    (variant(id=None), "Problem with data type"),
    (variant(id="1", name=KeyError), "Problem with data type"),
    (variant(name="Ana"), "Missing surname or name"),
    (variant(name="Ana Maria Ruiz"), "Missing surname or name"),
    (variant(name=""), "Missing surname or name"),
    (variant(name=None), "Missing surname or name"),
    (variant(name=5), "Missing surname or name"),
    (variant(name="Ana  Ruiz"), "Missing surname or name"),
    (variant(name=" Ana Ruiz"), "Missing surname or name"),
    (variant(name="Ana Ruiz "), "Missing surname or name"),
    (variant(name="Ana\tRuiz"), None),
    (variant(name="Ana Ruiz"), None),
    (variant(name="Ana Ruiz\n"), None),
    (variant(name="Ana Ruiz\r"), "Missing surname or name"),
    (variant(datetime="2021-5-6T7:8:9Z"), None),
    (variant(datetime="2021-05-06t07:08:09z"), None),
    (variant(datetime="2021-02-30T07:08:09Z"), "Problem with datetime ISO format"),
    (variant(datetime="2021-05-06T24:00:00Z"), "Problem with datetime ISO format"),
    (variant(datetime="0000-05-06T07:08:09Z"), "Problem with datetime ISO format"),
    (variant(datetime="2021-05-06T07:08:09.5Z"), "Problem with datetime ISO format"),
    (variant(datetime="2021-05-06T07:08:09+00:00"), "Problem with datetime ISO format"),
    (variant(datetime="2021-05-06T07:08:09"), "Problem with datetime ISO format"),
    (variant(datetime="2021-05-06T07:08:60Z"), "Problem with datetime ISO format"),
    (variant(datetime=None), "Problem with datetime ISO format"),
    (variant(id=True), None),
    (variant(id=3000000000), None),
]


def _requests(spark, bodies, table="employees"):
    rows = [(i + 1, table, b, dt.datetime(2024, 1, 1)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id BIGINT, table_name STRING, body STRING, received_at TIMESTAMP")


def _plan(spark, requests, tables):
    return plan_ingest(requests, tables, new_run_dir(spark, "edge"))


def _empty(spark, spec):
    return spark.createDataFrame([], spec.ddl())


def test_record_rules(spark):
    bodies = [json.dumps(rec) for rec, _ in RECORD_CASES]
    # 1.0 and 1e2 must be written literally, json.dumps would not keep them
    bodies += ['{"id": 1.0, "name": "Ana Ruiz", "datetime": "2021-05-06T07:08:09Z", "department_id": 1, "job_id": 1}',
               '{"id": 1e2, "name": "Ana Ruiz", "datetime": "2021-05-06T07:08:09Z", "department_id": 1, "job_id": 1}']
    expected = [err for _, err in RECORD_CASES] + ["Problem with data type", "Problem with data type"]
    plan = _plan(spark, _requests(spark, bodies), {"employees": _empty(spark, EMPLOYEES)})
    got = {r["request_id"]: r["error"] for r in plan.all_validated().collect()}
    assert [got[i + 1] for i in range(len(bodies))] == expected


def test_storable_checks_fail_request(spark):
    bodies = [json.dumps([variant(id=True)]), json.dumps([variant(id=3000000000)]),
              json.dumps([variant(name="A" * 128 + " " + "B" * 127)]), json.dumps([variant(id=7)])]
    plan = _plan(spark, _requests(spark, bodies), {"employees": _empty(spark, EMPLOYEES)})
    got = {r["request_id"]: r["status"] for r in plan.outcomes().collect()}
    assert got == {1: 400, 2: 400, 3: 400, 4: 200}


def test_request_level_cases(spark):
    existing = spark.createDataFrame([(50, "Old Timer", None, 1, 1)], EMPLOYEES.ddl())
    bodies = [None, "", "not json", '[{"id": 1', json.dumps(variant(id=10)), "[]",
              '[5, "x", null, [1]]', json.dumps([variant(id=11, name="x")]),
              json.dumps([variant(id=12), variant(id=12)]),
              json.dumps([variant(id=13), variant(id=13, name="x")]),
              json.dumps([variant(id=14), variant(id=50)]),
              json.dumps([variant(id=2000 + i) for i in range(1001)]),
              "[1] trailing"]
    plan = _plan(spark, _requests(spark, bodies), {"employees": existing})
    got = {r["request_id"]: (r["status"], r["inserted"], r["rejected"], r["skipped"]) for r in plan.outcomes().collect()}
    assert got == {1: (400, 0, 0, 0), 2: (400, 0, 0, 0), 3: (400, 0, 0, 0), 4: (400, 0, 0, 0),
                   5: (200, 1, 0, 0), 6: (200, 0, 0, 0), 7: (200, 0, 0, 4), 8: (200, 0, 1, 0),
                   9: (400, 0, 0, 0), 10: (200, 1, 1, 0), 11: (400, 0, 0, 0), 12: (200, 1001, 0, 0),
                   13: (400, 0, 0, 0)}


def test_failed_request_frees_ids(spark):
    bodies = [json.dumps([variant(id=1), variant(id=2)]), json.dumps([variant(id=2), variant(id=3)]),
              json.dumps([variant(id=3)])]
    plan = _plan(spark, _requests(spark, bodies), {"employees": _empty(spark, EMPLOYEES)})
    got = {r["request_id"]: (r["status"], r["inserted"]) for r in plan.outcomes().collect()}
    assert got == {1: (200, 2), 2: (400, 0), 3: (200, 1)}


def test_long_chain_matches_serial_model(spark):
    # each request shares one id with the next; a serial handler alternates
    bodies = [json.dumps([variant(id=i), variant(id=i + 1)]) for i in range(1, 12)]
    bodies.append(json.dumps([variant(id=5)]))
    plan = _plan(spark, _requests(spark, bodies), {"employees": _empty(spark, EMPLOYEES)})
    got = {r["request_id"]: r["accepted"] for r in plan.decisions.collect()}
    _, outcomes, _ = serial_run([(i + 1, "employees", b) for i, b in enumerate(bodies)], {"employees": set()})
    assert got == {k: v[1] for k, v in outcomes.items()}


def test_dimension_records(spark):
    bodies = [json.dumps([{"id": 1, "job": "Analyst"}, {"id": 2, "job": ""}, {"id": 3, "job": None},
                          {"id": "4", "job": "x"}, {"id": 5}, {"job": "y"}])]
    plan = _plan(spark, _requests(spark, bodies, "jobs"), {"jobs": _empty(spark, JOBS)})
    got = {r["pos"]: r["error"] for r in plan.all_validated().collect()}
    assert got == {0: None, 1: None, 2: "Problem with data type", 3: "Problem with data type",
                   4: "Missing field or fields incorrect", 5: "Missing field or fields incorrect"}
    assert sorted(tuple(r) for r in plan.inserted("jobs").collect()) == [(1, "Analyst"), (2, "")]


# ---------------------------------------------------------------- CSV history lines

def test_history_line_parsing(spark):
    lines = ['1,"Ruiz, Ana",2021-01-01T00:00:00Z,1,1', '2,"Say ""hi""",2021-01-01 10:00:00,2,2',
             "3,,2021-02-30T10:00:00Z,,", "4,Short Row", "5,Extra Field,N/A,1,1,extra",
             "id,name,datetime,department_id,job_id", " 6 ,Spaced Id,31/12/2021 09:00,12.0,1e3",
             "12.0,Decimal Id,,1,1", "3000000000,Too Big,,1,1", "1,Repeated Id,,1,1", "",
             "7," + "x" * 256 + ",,1,1"]
    rows = [("employees", "landing/employees/a.csv", i + 1, line, dt.datetime(2023, 10, 2)) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "table_name STRING, file_path STRING, line_no INT, line STRING, landed_at TIMESTAMP")
    classified = {r["line_no"]: r for r in M.classify_lines(df, EMPLOYEES).collect()}
    assert 11 not in classified
    reasons = {k: r["reason"] for k, r in classified.items()}
    assert reasons == {1: None, 2: None, 3: None, 4: None, 5: None, 6: "bad_key", 7: None, 8: "bad_key",
                       9: "key_out_of_range", 10: "duplicate_key", 12: "too_long"}
    assert classified[1]["name"] == "Ruiz, Ana" and classified[2]["name"] == 'Say "hi"'
    assert classified[3]["name"] is None and classified[3]["datetime"] is None and classified[3]["job_id"] is None
    assert classified[4]["datetime"] is None and classified[5]["department_id"] == 1
    assert classified[2]["datetime"] == dt.datetime(2021, 1, 1, 10, 0)
    assert classified[7]["id"] == 6 and classified[7]["department_id"] is None and classified[7]["job_id"] is None


# ---------------------------------------------------------------- snapshots

def test_backup_restore_round_trip_and_refusals(spark):
    root = new_run_dir(spark, "snapshots")
    wh = Warehouse(spark, f"{root}/wh")
    wh.create("departments")
    rows = [(1, "Sales"), (2, None), (3, ""), (4, "Opérations Régionales")]
    wh.append("departments", spark.createDataFrame(rows, DEPARTMENTS.ddl()))
    at = dt.datetime(2024, 1, 2, 3, 4, 5)
    name, path = S.backup(spark, wh.read("departments"), root, "departments", at)
    assert name == "departments_backup_2024-01-02T03-04-05"
    with pytest.raises(Exception):
        S.backup(spark, wh.read("departments"), root, "departments", at)
    wh.append("departments", spark.createDataFrame([(9, "Later")], DEPARTMENTS.ddl()))
    bad = spark.createDataFrame([(1, "x"), (1, "x")], DEPARTMENTS.ddl())
    with pytest.raises(S.SnapshotRefused):
        S.restore(wh, DEPARTMENTS, bad)
    with pytest.raises(S.SnapshotRefused):
        S.restore(wh, DEPARTMENTS, None)
    assert wh.read("departments").count() == 5
    S.restore(wh, DEPARTMENTS, S.read_snapshot(spark, path))
    assert sorted(map(tuple, wh.read("departments").collect()), key=str) == sorted(rows, key=str)
    stored = []
    local = path.split(":", 1)[1] if path.startswith("file:") else path
    for part in sorted(n for n in os.listdir(local) if n.startswith("part-")):
        stored += [r["id"] for r in S.read_snapshot(spark, f"{path}/{part}").collect()]
    assert stored == sorted(stored) and len(stored) == 4


def test_backup_of_empty_table_and_text_times(spark):
    root = new_run_dir(spark, "snapshots-empty")
    _, path = S.backup(spark, spark.createDataFrame([], EMPLOYEES.ddl()), root, "employees")
    assert S.read_snapshot(spark, path).count() == 0
    text = spark.createDataFrame(
        [(1, "Ana Ruiz", "2021-01-02T03:04:05.123456", 1, 1), (2, "Bo Li", "2021-01-02 03:04:05", 1, 1),
         (3, "Cy Do", "02/01/2021", 1, 1), (4, "Di Ro", None, 1, 1)],
        "id BIGINT, name STRING, datetime STRING, department_id INT, job_id INT")
    got = {r["id"]: r["datetime"] for r in S.conform(text, EMPLOYEES).collect()}
    assert got == {1: dt.datetime(2021, 1, 2, 3, 4, 5, 123456), 2: dt.datetime(2021, 1, 2, 3, 4, 5),
                   3: None, 4: None}


def test_unique_work_folders(spark):
    assert new_run_dir(spark, "x") != new_run_dir(spark, "x")


def test_responses_list_rejects_in_order(spark):
    bodies = [json.dumps([variant(id=31, name="x"), variant(id=32), variant(id=33, job_id="7")]),
              json.dumps([variant(id=34), variant(id=34), variant(id=35, name="y")])]
    plan = _plan(spark, _requests(spark, bodies), {"employees": _empty(spark, EMPLOYEES)})
    got = {r["request_id"]: (r["status_code"], json.loads(r["body"])) for r in plan.responses().collect()}
    status, body = got[1]
    assert status == 200 and body["message"] == "Batch processed successfully"
    assert [(t["error"], t["id"]) for t in body["failed_transactions"]] == [
        ("Missing surname or name", 31), ("Problem with data type", 33)]
    status, body = got[2]
    assert status == 400 and set(body) == {"message"}
    assert body["message"].startswith("Error while inserting valid format transactions")


def test_ingest_rerun_resumes_without_duplicates(spark):
    from hirelake.operators.ingest import run_ingest
    root = new_run_dir(spark, "resume")
    wh = Warehouse(spark, f"{root}/wh")
    reqs = _requests(spark, [json.dumps([variant(id=61), variant(id=62, name="x")]), json.dumps([variant(id=63)])])
    run_ingest(wh, reqs, f"{root}/work", ["employees"])
    run_ingest(wh, reqs, f"{root}/work", ["employees"])
    assert sorted(r["id"] for r in wh.read("employees").collect()) == [61, 63]
    assert wh.read("outcomes").count() == 2 and wh.read("rejects").count() == 1


def test_landed_lines_numbered_across_file_blocks(spark):
    from hirelake.sources.history import read_landed_lines
    root = new_run_dir(spark, "landed")
    local = re.sub(r"\Afile:(//)?", "", root)
    files = {"landing/employees/2021/07/part.csv": [f"{i},Ana Ruiz{i},2021-07-01T00:00:00Z,1,1" for i in range(1, 41)],
             "landing/jobs/part.csv": ["1,Analyst", "", "2,Engineer"]}
    for rel, lines in files.items():
        os.makedirs(os.path.dirname(f"{local}/{rel}"), exist_ok=True)
        with open(f"{local}/{rel}", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = read_landed_lines(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(r["file_path"], []).append((r["line_no"], r["line"], r["table_name"]))
    for rel, lines in files.items():
        table = rel.split("/")[1]
        assert sorted(by_file[rel]) == [(i + 1, line, table) for i, line in enumerate(lines)]
    assert len(read_landed_lines(spark, root, "jobs").collect()) == 3


def test_claimed_ids_same_under_and_over_the_broadcast_bound(spark, monkeypatch):
    from hirelake.operators import conflicts
    claimed = spark.createDataFrame(
        [(t, None if i is None else Decimal(i)) for t, i in
         [("employees", 1), ("employees", 1), ("jobs", 1), ("employees", 5), ("employees", None)]],
        "table_name STRING, id_value DECIMAL(38,0)")
    existing = spark.createDataFrame(
        [(t, None if i is None else Decimal(i)) for t, i in
         [("employees", 1), ("employees", 2), ("jobs", 3), ("departments", 5), ("employees", None)]],
        "table_name STRING, id_value DECIMAL(38,0)")

    def found():
        return sorted((r["table_name"], int(r["id_value"]))
                      for r in conflicts.ids_in_tables(claimed, existing).collect())

    broadcast = found()
    monkeypatch.setattr(conflicts, "BROADCAST_ROW_LIMIT", 2)
    assert found() == broadcast == [("employees", 1)]
