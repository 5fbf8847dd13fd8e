"""Loading, tracing, recovering and dating the hiring tables, against serial models.
All hand-made rows here are made up for the test."""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake.operators import loading
from hirelake.operators.snapshots import record_history
from hirelake.plans import loading as jobs
from hirelake.plans import snapshots
from hirelake.session import new_run_dir
from hirelake.sources.tables import HiringData
from hirelake.specs import EMPLOYEES, SPECS
from hirelake.warehouse import LOG_TABLES, Warehouse
from serial_model import FIELDS, run, wallclock
from test_migration_model import integer, model


def requests_of(table):
    return [tuple(r) for r in table.select("request_id", "table_name", "body").collect()]


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    """A warehouse whose first load stopped before its backups, and what two more loads report."""
    data = HiringData(spark, data_dir)
    warehouse = Warehouse.named(spark, f"lasting_{new_run_dir(spark, 'x')[-12:]}", new_run_dir(spark, "warehouses"))
    load = lambda wh: loading.load_warehouse(wh, lambda table: data.history_lines, data.insert_requests).collect()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(loading, "back_up", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load(warehouse)
    first = load(warehouse)
    logs = {t: warehouse.read(t).count() for t in (*SPECS, *LOG_TABLES)}
    # Another catalog finds the same tables.
    again = Warehouse(spark, warehouse.root, f"{warehouse.database}_again")
    return again, first, load(again), logs


def test_a_second_load_adds_nothing(loaded):
    warehouse, first, second, logs = loaded
    assert sorted(first) == sorted(second) and len(first) == 3
    assert {t: warehouse.read(t).count() for t in logs} == logs
    for r in first:
        assert r["rows"] == r["migrated"] + r["inserted"] == logs[r["table_name"]]


def test_every_row_has_the_source_of_a_serial_load(spark, data_dir, loaded):
    warehouse, first, _, _ = loaded
    data = HiringData(spark, data_dir)
    lines, want, ids = data.history_lines.collect(), {}, {}
    for table in FIELDS:
        reasons = model(lines, table)[1]
        kept = {(r["file_path"], r["line_no"]): integer(next(csv.reader([r["line"]]))[0]) for r in lines
                if r["table_name"] == table and r["line"] and (r["file_path"], r["line_no"]) not in reasons}
        want |= {(table, i): ("history", *line, None, None) for line, i in kept.items()}
        ids[table] = set(kept.values())
    requests = requests_of(data.insert_requests)
    records, outcomes, _ = run(requests, ids)
    table_of = {rid: table for rid, table, _ in requests}
    want |= {(table_of[rid], r["id"]): ("request", None, None, rid, pos)
             for (rid, pos), (_, error, r) in records.items() if error is None and outcomes[rid][1]}
    rows = warehouse.read("sources").collect()
    assert len(rows) == len(want) and {(r["table_name"], r["id"]): tuple(r)[2:] for r in rows} == want
    rejected = {t: sum(1 for (rid, _), r in records.items() if r[1] and table_of[rid] == t) for t in FIELDS}
    assert {r["table_name"]: r["rejected"] for r in first} == rejected


def test_traced_employees(spark, data_dir, loaded):
    traced = jobs.trace_employee_source(spark, data_dir)
    assert traced.dtypes[0] == ("id", "int")
    want = loaded[0].read("sources").where("table_name = 'employees'").drop("table_name")
    assert sorted(map(str, traced.collect())) == sorted(map(str, want.select(F.col("id").cast("int"), *want.columns[1:]).collect()))


def test_recovery_equals_a_serial_replay(spark, data_dir):
    data, backups = HiringData(spark, data_dir), {}
    for r in data.employee_backups.collect():
        backups.setdefault(r["snapshot_name"], []).append(r)
    usable = [n for n, rows in backups.items() if len({r["id"] for r in rows}) == len(rows)
              and all(len(r["name"] or "") <= 255 for r in rows)]
    want = []
    if usable:
        taken = dt.datetime.strptime(max(usable).split("_")[-1], "%Y-%m-%dT%H-%M-%S")
        later = data.insert_requests.where((F.col("received_at") > F.lit(str(taken)).cast("timestamp")) & (F.col("table_name") == "employees"))
        ids = {r["id"] for r in backups[max(usable)]}
        inserted = run(requests_of(later), {"employees": ids, "departments": set(), "jobs": set()})[2]["employees"]
        want = [(r["id"], r["name"], r["department_id"], r["job_id"]) for r in [*backups[max(usable)], *inserted]]
        assert all(wallclock(r["datetime"]) for r in inserted)
    warehouse = Warehouse(spark, new_run_dir(spark, "recovery"))
    for _ in range(2):                       # recovering again changes nothing
        rows = snapshots.recover_employees(spark, data_dir, warehouse).collect()
        assert sorted(((r["id"], r["name"], r["department_id"], r["job_id"]) for r in rows), key=str) == sorted(want, key=str)


def test_without_a_usable_backup_nothing_is_recovered(spark):
    from hirelake.operators.recovery import recover
    row = (1, "Ana Ruiz", "2021-01-02 03:04:05", 1, 1)
    damaged = spark.createDataFrame([("employees_backup_2023-01-01T00-00-00", *row)] * 2 + [("employees_copy", *row)],
                                    "snapshot_name string, id long, name string, datetime string, department_id int, job_id int")
    requests = spark.createDataFrame([(1, "employees", "[]", dt.datetime(2024, 1, 1))],
                                     "request_id long, table_name string, body string, received_at timestamp")
    warehouse = Warehouse(spark, new_run_dir(spark, "no-backup"))
    warehouse.append("employees", spark.createDataFrame([(5, None, None, None, None)], EMPLOYEES.ddl()))
    assert recover(warehouse, EMPLOYEES, damaged, requests).count() == 0


def test_versions_that_return_and_coexist(spark):
    days = [f"employees_backup_2023-01-0{d}T00-00-00" for d in range(1, 6)]
    held = {(1, "a"): [1, 2, 4], (1, "b"): [3], (2, None): [1, 2, 3, 4, 5], (3, "x"): [5], (3, "y"): [5], (4, ""): [2, 3]}
    rows = [(days[d - 1], i, name, "2020-01-01T00:00:00", None, 7) for (i, name), own in held.items() for d in own]
    table = spark.createDataFrame(rows + rows[:3], "snapshot_name string, id long, name string, datetime string, department_id int, job_id int")
    got = {(r["id"], r["name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in record_history(table, EMPLOYEES).collect()}
    assert got == {(1, "a", 1, 3), (1, "a", 4, 5), (1, "b", 3, 4), (2, None, 1, None), (3, "x", 5, None), (3, "y", 5, None), (4, "", 2, 4)}
    assert record_history(table.where("false"), EMPLOYEES).count() == 0
