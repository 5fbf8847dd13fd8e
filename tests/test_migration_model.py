"""Migration jobs agree with a plain-Python model built on the csv module."""

import csv
import datetime
import re

import pytest

from hirelake.plans import migration
from hirelake.sources.tables import HiringData

COLUMNS = {
    "departments": [("id", "int"), ("department", "text")],
    "jobs": [("id", "int"), ("job", "text")],
    "employees": [("id", "int"), ("name", "text"), ("datetime", "datetime"),
                  ("department_id", "int"), ("job_id", "int")],
}
INTEGER = re.compile(r"[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*", re.ASCII)
WHEN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z| [0-9]{2}:[0-9]{2}:[0-9]{2})")


def integer(text):
    return int(text) if text is not None and INTEGER.fullmatch(text) else None


def when(text):
    if text is None or not WHEN.fullmatch(text):
        return None
    try:
        return datetime.datetime(*(int(x) for x in re.findall(r"[0-9]+", text)))
    except ValueError:
        return None


def model(lines, table):
    """Kept rows and quarantine reasons for one table, first kept line wins."""
    kept, reasons, seen = [], {}, set()
    rows = sorted((r for r in lines if r["table_name"] == table and r["line"] != ""),
                  key=lambda r: (r["landed_at"], r["file_path"], r["line_no"]))
    for r in rows:
        fields = next(csv.reader([r["line"]]))
        fields = [f if f != "" else None for f in fields] + [None] * len(COLUMNS[table])
        fields = fields[:len(COLUMNS[table])]
        key = integer(fields[0])
        texts = [f for f, (_, kind) in zip(fields, COLUMNS[table]) if kind == "text"]
        if key is None:
            reason = "bad_key"
        elif not -2**31 <= key <= 2**31 - 1:
            reason = "key_out_of_range"
        elif any(t is not None and len(t) > 255 for t in texts):
            reason = "too_long"
        elif key in seen:
            reason = "duplicate_key"
        else:
            reason = None
        if reason:
            reasons[(r["file_path"], r["line_no"])] = reason
            continue
        seen.add(key)
        row = []
        for f, (_, kind) in zip(fields, COLUMNS[table]):
            if kind == "int":
                v = integer(f)
                row.append(v if v is not None and -2**31 <= v <= 2**31 - 1 else None)
            elif kind == "datetime":
                row.append(when(f))
            else:
                row.append(f)
        kept.append(tuple(row))
    return kept, reasons


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return HiringData(spark, data_dir).history_lines.collect()


def key(t):
    return [(x is None, str(x)) for x in t]


@pytest.mark.parametrize("table", ["departments", "jobs", "employees"])
def test_migrated_table(spark, data_dir, lines, table):
    kept, _ = model(lines, table)
    got = getattr(migration, f"migrate_{table}_csv")(spark, data_dir).collect()
    assert sorted(map(tuple, got), key=key) == sorted(kept, key=key)


def test_quarantine(spark, data_dir, lines):
    want = {}
    for table in COLUMNS:
        want.update(model(lines, table)[1])
    got = {(r["file_path"], r["line_no"]): r["reason"] for r in migration.migration_quarantine(spark, data_dir).collect()}
    assert got == want


def test_rerun_adds_nothing(spark, data_dir):
    from hirelake.session import new_run_dir
    from hirelake.warehouse import Warehouse
    wh = Warehouse(spark, new_run_dir(spark, "rerun"))
    lines_df = HiringData(spark, data_dir).history_lines
    first = {r["table_name"]: (r["loaded"], r["quarantined"]) for r in migration.migrate_all(spark, lines_df, wh).collect()}
    again = {r["table_name"]: (r["loaded"], r["quarantined"]) for r in migration.migrate_all(spark, lines_df, wh).collect()}
    assert all(v == (0, 0) for v in again.values())
    assert wh.read("employees").count() == first["employees"][0]


def test_file_inventory_adds_up(spark, data_dir):
    for r in migration.history_file_inventory(spark, data_dir).collect():
        assert r["loaded"] + r["quarantined"] == r["lines"]
