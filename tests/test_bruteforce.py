"""Queries checked against brute-force Python over the same rows, chiefly those without reference SQL."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from hirelake.plans import ingest, profiles, reports
from hirelake.sources.tables import HiringData

NAME = re.compile(r"^\S+\s\S+$")


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    d = HiringData(spark, data_dir)
    return d.employees.collect(), d.departments.collect(), d.jobs.collect()


def test_approx_distinct_names(spark, data_dir, rows):
    employees, _, _ = rows
    exact = defaultdict(set)
    for r in employees:
        names = exact[r["department_id"]]
        if r["name"] is not None:
            names.add(r["name"])
    got = {r["department_id"]: r["estimated_names"]
           for r in profiles.approx_distinct_names_per_department(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, names in exact.items():
        n = len(names)
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_approx_top_jobs(spark, data_dir, rows):
    employees, _, _ = rows
    counts = Counter(r["job_id"] for r in employees if r["job_id"] is not None)
    total = sum(counts.values())
    got = {r["job_id"]: r["estimated_hires"] for r in profiles.approx_top_jobs(spark, data_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.005 * total and abs(v - counts[k]) <= 0.001 * total for k, v in got.items())


def test_approx_quartiles(spark, data_dir):
    report = reports.hires_by_quarter(spark, data_dir).collect()
    got = {r["column"]: r for r in profiles.approx_quarter_quartiles(spark, data_dir).collect()}
    for col, r in got.items():
        values = sorted(x[col] for x in report)
        n = len(values)
        assert r["n"] == n
        for p, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            positions = [i for i, v in enumerate(values) if v == r[key]]
            assert positions and min(abs(i - p * n) for i in positions) <= 0.01 * n + 1


def _normalize(s):
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


def test_name_collisions(spark, data_dir, rows):
    _, departments, jobs = rows
    want = {}
    for table, dim, col in (("departments", departments, "department"), ("jobs", jobs, "job")):
        groups = defaultdict(lambda: (set(), set()))
        for r in dim:
            if r[col] is not None:
                names, ids = groups[_normalize(r[col])]
                names.add(r[col])
                ids.add(r["id"])
        for norm, (names, ids) in groups.items():
            if len(names) >= 2:
                want[(table, norm)] = (sorted(names, key=lambda s: s.encode()), sorted(ids))
    got = {(r["table_name"], r["normalized"]): (r["names"], r["ids"])
           for r in profiles.dimension_name_collisions(spark, data_dir).collect()}
    assert got == want


def test_job_families(spark, data_dir, rows):
    employees, _, jobs = rows
    hires = Counter(r["job_id"] for r in employees if r["datetime"] is not None and r["datetime"].year == 2021)
    families = defaultdict(list)
    for r in jobs:
        if r["job"] is None:
            continue
        f = re.sub(r" (i|ii|iii|iv)\Z", "", _normalize(r["job"]))
        f = re.sub(r"\A(senior|lead) ", "", f)
        families[f].append(r["id"])
    want = {f: (sorted(ids), sum(hires[i] for i in ids)) for f, ids in families.items()}
    got = {r["family"]: (r["job_ids"], r["hires"]) for r in profiles.job_title_families(spark, data_dir).collect()}
    assert got == want


def test_name_rule_profiles(spark, data_dir, rows):
    employees, departments, jobs = rows
    invalid = {r["id"] for r in employees if r["name"] is None or not NAME.match(r["name"])}
    assert {r["id"] for r in profiles.invalid_employee_names(spark, data_dir).collect()} == invalid
    dept_ids, job_ids = {r["id"] for r in departments}, {r["id"] for r in jobs}
    s = profiles.employee_quality_summary(spark, data_dir).first()
    assert tuple(s) == (
        len(employees), sum(r["name"] is None for r in employees),
        sum(r["name"] is not None and not NAME.match(r["name"]) for r in employees),
        sum(r["datetime"] is None for r in employees),
        sum(r["department_id"] is None for r in employees),
        sum(r["department_id"] is not None and r["department_id"] not in dept_ids for r in employees),
        sum(r["job_id"] is None for r in employees),
        sum(r["job_id"] is not None and r["job_id"] not in job_ids for r in employees))


def test_forecast_is_a_least_squares_line(spark, data_dir, rows):
    employees, departments, _ = rows
    dept_ids = {r["id"] for r in departments}
    series = defaultdict(Counter)
    for r in employees:
        if r["datetime"] is not None and r["department_id"] in dept_ids:
            t = r["datetime"].year * 4 + (r["datetime"].month - 1) // 3
            series[r["department_id"]][t] += 1
    got = {r["department_id"]: r for r in reports.forecast_quarterly_hires(spark, data_dir).collect()}
    assert set(got) == set(series)
    last = max(t for counts in series.values() for t in counts)
    for dep, counts in series.items():
        ts = list(range(min(counts), last + 1))
        ys = [counts.get(t, 0) for t in ts]
        if len(ts) > 1:
            slope, intercept = np.polyfit(ts, ys, 1)
            expected = max(slope * (ts[-1] + 1) + intercept, 0.0)
        else:
            expected = float(ys[0])
        assert math.isclose(got[dep]["forecast_hires"], expected, rel_tol=1e-6, abs_tol=1e-6)
        assert got[dep]["last_quarter_hires"] == ys[-1]


def test_turnover_against_serial_quarters(spark, data_dir, rows):
    employees, departments, jobs = rows
    dept_names = defaultdict(list)
    for d in departments:
        dept_names[d["id"]].append(d["department"])
    job_names = defaultdict(list)
    for j in jobs:
        job_names[j["id"]].append(j["job"])
    hires = defaultdict(Counter)
    for e in employees:
        if e["datetime"] is None or e["department_id"] is None or e["job_id"] is None:
            continue
        t = e["datetime"].year * 4 + (e["datetime"].month - 1) // 3
        for dn in dept_names.get(e["department_id"], []):
            for jn in job_names.get(e["job_id"], []):
                hires[(dn, jn)][t] += 1
    want = []
    for (dn, jn), by_t in hires.items():
        for t in range(min(by_t), max(by_t) + 1):
            n, prev = by_t.get(t, 0), by_t.get(t - 1, 0)
            want.append((dn, jn, t // 4, t % 4 + 1, n, prev, n - prev))
    got = [tuple(r) for r in reports.department_job_turnover(spark, data_dir).collect()]
    assert Counter(got) == Counter(want)


def test_reject_samples_pick_the_first_failing_record(spark, data_dir):
    groups = defaultdict(list)
    for r in ingest.request_rejects(spark, data_dir).collect():
        groups[(r["table_name"], r["field"], r["error"])].append((r["request_id"], r["pos"], r["record"]))
    want = {k: (len(v), *min(v)) for k, v in groups.items()}
    got = {(r["table_name"], r["field"], r["error"]):
           (r["rejects"], r["example_request_id"], r["example_pos"], r["example_record"])
           for r in ingest.reject_samples_per_error(spark, data_dir).collect()}
    assert got == want
