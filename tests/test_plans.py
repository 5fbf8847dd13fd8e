"""Physical plans: filters reach the scan, no Python in the hot path, no cross joins."""

import contextlib
import io
import re

from hirelake.operators import migration as M
from hirelake.operators.validation import validate_any
from hirelake.plans import profiles, reports
from hirelake.sources import requests as Q
from hirelake.sources.tables import HiringData
from hirelake.specs import EMPLOYEES


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_quarterly_report_pushes_year_and_prunes_columns(spark, small_dir):
    text = plan_text(reports.hires_by_quarter(spark, small_dir))
    assert "GreaterThanOrEqual(datetime,2021-01-01T00:00)" in text
    assert "LessThan(datetime,2022-01-01T00:00)" in text
    assert "ReadSchema: struct<datetime:timestamp_ntz,department_id:int,job_id:int>" in text
    assert text.count("BroadcastHashJoin") >= 2
    assert "EvalPython" not in text


def test_mean_reports_use_no_cross_join(spark, small_dir):
    for fn in (reports.departments_above_mean, reports.departments_above_mean_by_year,
               reports.jobs_above_mean, reports.department_hire_share, profiles.approx_top_jobs):
        text = plan_text(fn(spark, small_dir))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, fn.__name__


def test_validation_stays_in_the_jvm(spark, small_dir):
    reqs = HiringData(spark, small_dir).insert_requests
    text = plan_text(validate_any(Q.request_elements(Q.parse_bodies(Q.distinct_requests(reqs)))))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_filters_neither_parse_nor_check_records_again(spark, small_dir):
    reqs = HiringData(spark, small_dir).insert_requests
    checked = validate_any(Q.request_elements(Q.parse_bodies(Q.distinct_requests(reqs))))
    text = plan_text(checked.where("error IS NOT NULL").groupBy("error").count())
    filters = re.findall(r"^\(\d+\) Filter.*?\n\n", text, re.M | re.S)
    assert filters and not any("parseJson" in f or "schemaOfVariant" in f for f in filters)


def test_first_line_wins_without_a_window(spark, small_dir):
    lines = HiringData(spark, small_dir).history_lines
    text = plan_text(M.classify_lines(lines, EMPLOYEES))
    assert "Window" not in text and "EvalPython" not in text


def test_above_mean_scans_the_fact_table_once(spark, small_dir):
    df = reports.departments_above_mean(spark, small_dir)
    df.collect()
    text = plan_text(df)
    final = text.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    ids = re.findall(r"Scan parquet\s+\((\d+)\)", final)
    details = {i: text.split(f"({i}) Scan parquet", 1)[1].split("\n\n", 1)[0] for i in ids}
    assert sum("employees.parquet" in d for d in details.values()) == 1


def test_turnover_scans_the_fact_table_once_without_a_window(spark, small_dir):
    text = plan_text(reports.department_job_turnover(spark, small_dir))
    ids = re.findall(r"Scan parquet\s+\((\d+)\)", text)
    details = [text.split(f"({i}) Scan parquet", 1)[1].split("\n\n", 1)[0] for i in set(ids)]
    assert sum("employees.parquet" in d for d in details) == 1
    assert "Window" not in text and "CartesianProduct" not in text
