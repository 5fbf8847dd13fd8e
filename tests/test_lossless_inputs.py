"""Nothing a client or a file says is lost: odd JSON bodies, long integers, CSV text, late deliveries.
All records here are made up for the test."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from hirelake.operators import migration, reports
from hirelake.operators.ingest import plan_ingest
from hirelake.operators.validation import validate_all
from hirelake.sources.csv_files import read_csv, write_csv
from hirelake.sources.requests import parse_bodies, request_elements
from hirelake.specs import DEPARTMENTS
from hirelake.streaming.monitors import read_latest, rejects_per_hour, start_complete_sink

LONG = "1" * 40
BODIES = [
    ('{"id":1,"department":"a"}', 1), (' [ {"id":1} , 5 ] \n', 2), ("[]", 0), ("5", 1), ("null", 1), ('"x"', 1),
    ('{"id":1}\n{"id":2}', None), ("[1] [2]", None), ('{"id":1}] {"id":2}', None), ("1] [2", None), ("[1] x", None),
    ('1,"end":0} x', None), ("1, 2", None), ("", None), ("  ", None), ("[1", None), (None, None)]


@pytest.mark.parametrize("body, n", BODIES)
def test_a_body_is_one_document(spark, body, n):
    rows = spark.createDataFrame([(1, "departments", body)], "request_id long, table_name string, body string")
    got = parse_bodies(rows).select("valid_body", F.size("elements").alias("n")).first()
    assert (got["valid_body"], got["n"] if got["valid_body"] else None) == (n is not None, n)


def test_integers_of_any_length(spark):
    ids = {LONG: None, "-" + LONG: None, "1234567890123456789": None, "12345678901234567890.0": "Problem with data type",
           "1234567890123456789.0": "Problem with data type", "1e30": "Problem with data type",
           f'"{LONG}"': "Problem with data type", "true": None}
    rows = spark.createDataFrame([(i, "departments", f'[{{"id":{v},"department":"{LONG}"}}]') for i, v in enumerate(ids)],
                                 "request_id long, table_name string, body string")
    got = {r["request_id"]: r for r in validate_all(request_elements(parse_bodies(rows))).collect()}
    assert [got[i]["error"] for i in range(len(ids))] == list(ids.values())
    assert json.loads(got[0]["record"]) == {"id": int(LONG), "department": LONG}
    assert got[0]["violations"] == ["id"]


@pytest.mark.parametrize("depth", [1, 500])
def test_records_keep_numbers_and_strings_as_sent(spark, depth):
    record = r'{"n":[1.10,-12345678901234567890.50,1e40],"s-1":"n5","\"1\u0001":"\u00012\u0002 \\","x":{"n":-0.0,"":"s"}}'
    record = record[:-1] + ',"y":' + "[" * depth + "]" * depth + "}"
    rows = spark.createDataFrame([(1, "departments", f'[7, "{{", {record}, {{"id":1}}]')], "request_id long, table_name string, body string")
    got = {r["pos"]: r["record"] for r in validate_all(request_elements(parse_bodies(rows))).collect()}
    exact = {"parse_int": str, "parse_float": str}
    assert json.loads(got[2], **exact) == json.loads(record, **exact) and json.loads(got[3]) == {"id": 1}


def test_csv_round_trip_keeps_text_and_types(spark, tmp_path):
    names = [" Sales ", "", None, 'a "b"', "a,b", "a\nb", "\\N", "a\\"]
    rows = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    write_csv(rows, f"{tmp_path}/full")
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/full").collect())) == list(enumerate(names))
    write_csv(rows.where("false"), f"{tmp_path}/none")
    assert read_csv(spark, f"{tmp_path}/none", rows.schema).dtypes == rows.dtypes


def test_long_keys_and_files_of_empty_lines(spark):
    when = datetime.datetime(2023, 10, 1)
    rows = spark.createDataFrame(
        [("departments", "a.csv", i, line, when) for i, line in enumerate([f"{LONG},x", "0" * 40 + "7,y", "ops,z"], 1)]
        + [("departments", "b.csv", 1, "", when)], "table_name string, file_path string, line_no int, line string, landed_at timestamp")
    classified = migration.classify_lines(rows, DEPARTMENTS)
    assert [r["reason"] for r in classified.orderBy("line_no").collect()] == ["key_out_of_range", None, "bad_key"]
    files = {r["file_path"]: (r["lines"], r["loaded"], r["quarantined"])
             for r in migration.file_inventory(classified, rows).collect()}
    assert files == {"a.csv": (3, 1, 2), "b.csv": (0, 0, 0)}
    failed = {r["column_name"]: r["failed"] for r in migration.field_failures(rows, DEPARTMENTS).collect()}
    assert failed["id"] == 1


def test_rollup_of_a_year_without_hires(spark, small_dir):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("employees", "departments", "jobs")]
    assert [tuple(r) for r in reports.hires_rollup_department_job(*tables, 1990).collect()] == [("all", None, None, 0)]


def test_late_requests_count_in_their_own_hour(spark, tmp_path):
    bad = '[{"id":1}]'
    waves = [[(1, datetime.datetime(2024, 6, 1, 5, 30))],
             [(2, datetime.datetime(2024, 3, 1, 7, 10)), (1, datetime.datetime(2024, 6, 1, 5, 30))]]
    schema = "request_id long, table_name string, body string, received_at timestamp"
    for wave in waves:
        spark.createDataFrame([(i, "departments", bad, t) for i, t in wave], schema).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        start_complete_sink(rejects_per_hour(stream), f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    got = read_latest(spark, f"{tmp_path}/out", "window_start timestamp, error string, rejects long").collect()
    assert sorted((r["window_start"].month, r["rejects"]) for r in got) == [(3, 1), (6, 1)]


def test_a_chain_of_conflicts_is_decided_in_order(spark, tmp_path):
    """Each request shares an id with the next one, so every other one commits."""
    requests = spark.createDataFrame(
        [(i, "departments", json.dumps([{"id": 100 + i, "department": "a"}, {"id": 101 + i, "department": "b"}]))
         for i in range(9)], "request_id long, table_name string, body string")
    empty = spark.createDataFrame([], "id int, department string")
    plan = plan_ingest(requests, {"departments": empty}, f"{tmp_path}/work")
    assert {r["request_id"]: r["accepted"] for r in plan.decisions.collect()} == {i: i % 2 == 0 for i in range(9)}
