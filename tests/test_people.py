"""Duplicate hires, a person's records, headcount movements and key repair against plain Python."""

import datetime as dt
import random
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import Row
from pyspark.sql import functions as F

from hirelake.operators import people
from hirelake.operators.components import connected_groups
from hirelake.plans import people as jobs
from hirelake.session import new_run_dir
from hirelake.sources.tables import HiringData
from hirelake.warehouse import Warehouse

EMPLOYEE = "id long, name string, datetime timestamp_ntz, department_id int, job_id int"


def plain(name):
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def groups_of(nodes, links):
    label = {n: n for n in nodes}

    def root(n):
        while label[n] != n:
            n = label[n]
        return n
    for a, b in links:
        low, high = sorted((root(a), root(b)))
        label[high] = low
    return {n: root(n) for n in nodes}


def duplicates(rows):
    rows = [r for r in rows if None not in (r[1], r[2], r[3])]
    names = {r[0]: plain(r[1]) for r in rows}
    links = [(a[0], b[0]) for i, a in enumerate(rows) for b in rows[:i]
             if a[3] == b[3] and abs(a[2] - b[2]) <= dt.timedelta(days=1) and one_edit(names[a[0]], names[b[0]])]
    person = groups_of(names, links)
    size = Counter(person.values())
    return {(i, p, size[p]) for i, p in person.items() if size[p] > 1}


def test_duplicate_hires(spark):
    # Invented names, short and alike so that many are one edit apart.
    rng, start = random.Random(4), dt.datetime(2021, 3, 1)
    rows = [(i, "".join(rng.choices("ab é", k=rng.randint(0, 5))), start + dt.timedelta(hours=rng.randint(0, 900)), rng.randint(1, 3), None)
            for i in range(400)]
    rows += [(900, "Ann Lee", start, 7, 1), (901, " ann  LEE", start + dt.timedelta(days=1), 7, 2), (902, "Ann Le", start + dt.timedelta(days=2), 7, 2),
             (903, "Ann Lee", start + dt.timedelta(days=3, microseconds=1), 7, 2), (904, None, start, 7, 1), (905, "Ann Lee", None, 7, 1),
             (906, "Ann Lee", start, None, 1), (907, "Zoé X", start, 7, 1), (908, "Zoé X", start, 7, 1), (909, "xZoé ", start, 7, 1)]
    got = [tuple(r) for r in people.duplicate_hires(spark.createDataFrame(rows, EMPLOYEE)).collect()]
    assert len(got) == len(set(got)) and set(got) == duplicates(rows)
    assert people.duplicate_hires(spark.createDataFrame([], EMPLOYEE)).count() == 0


def test_connected_groups_with_a_hub(spark):
    rng = random.Random(5)
    links = [(0, i) for i in range(5000, 9000)] + [(i, i + 1) for i in range(100, 160)] + [(rng.randint(200, 900), rng.randint(200, 900)) for _ in range(300)]
    got = {r["node"]: r["component"] for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == groups_of(nodes, [(a, b) for a, b in links if a != b])


def test_headcount_movements(spark, data_dir):
    d = HiringData(spark, data_dir)
    held = defaultdict(lambda: defaultdict(set))
    for r in d.employee_backups.select("snapshot_name", "id", "department_id").collect():
        held[r[0]][r[2]].add(r[1])
    names = {r["id"]: r["department"] for r in d.departments.collect()}
    order, want = sorted(held, key=lambda s: s[-19:]), set()
    for a, b in zip(order, order[1:]):
        was, stays = (set().union(*held[s].values()) for s in (a, b))
        for k in held[a].keys() | held[b].keys():
            old, new = held[a].get(k, set()), held[b].get(k, set())
            came, went = new - old, old - new
            want.add((a, b, k, names.get(k), len(old), len(came - was), len(came & was), len(went - stays), len(went & stays), len(new)))
    got = [tuple(r) for r in jobs.headcount_movements(spark, data_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_person_records(spark):
    # Invented people and requests.
    employees = spark.createDataFrame([(1, "Zoé Lee", None, 1, 1), (2, "Lee,  ZOÉ", None, 1, 1), (3, "Lee, Zoé, Dr", None, 1, 1), (4, None, None, 1, 1)], EMPLOYEE)
    backups = spark.createDataFrame([Row(snapshot_name="s", id=1, name="zoé lee")] * 2)
    lines = spark.createDataFrame([("employees", "f", 1, '7,"Lee, Zoé",,1,1'), ("employees", "f", 2, "x,Zoé Lee"), ("jobs", "f", 3, "1,Zoé Lee"), ("employees", "f", 4, "8")],
                                  "table_name string, file_path string, line_no int, line string")
    requests = spark.createDataFrame([(5, "jobs", '[{"name": "Zoé Lee"}, {"name": 3}, "Zoé Lee", {"name": " zoé lee"}]'), (6, "employees", "{"), (7, "employees", None)] * 2,
                                     "request_id long, table_name string, body string")
    got = sorted(map(tuple, people.person_records("Zoé Lee", employees, backups, lines, requests).collect()), key=str)
    assert got == sorted([("employees", None, 1, "Zoé Lee"), ("employees", None, 2, "Lee,  ZOÉ"), ("employee_backups", "s", 1, "zoé lee"),
                          ("history_lines", "f", 1, "Lee, Zoé"), ("history_lines", "f", 2, "Zoé Lee"),
                          ("insert_requests", "5", 0, "Zoé Lee"), ("insert_requests", "5", 3, " zoé lee")], key=str)


def test_repair_leads_every_key_to_one_row(spark, data_dir):
    d = HiringData(spark, data_dir)
    wh = Warehouse(spark, new_run_dir(spark, "repair-test"))
    for table in ("departments", "jobs", "employees"):
        wh.append(table, getattr(d, table))

    def merged(rows):
        lowest = {}
        for i, name in sorted(map(tuple, rows)):
            if name is not None:
                lowest.setdefault(plain(name), (i, name))
        return {i: (i, None) if name is None else lowest[plain(name)] for i, name in map(tuple, rows)}
    departments, titles = merged(d.departments.collect()), merged(d.jobs.collect())
    none = (None, None)
    want = Counter((r["id"], *(departments.get(r["department_id"], (r["department_id"], None)) if r["department_id"] is not None else none),
                    *(titles.get(r["job_id"], (r["job_id"], None)) if r["job_id"] is not None else none)) for r in d.employees.collect())
    assert Counter(map(tuple, jobs.repair_star_schema(spark, data_dir, wh).collect())) == want
    tables = {t: Counter(map(tuple, wh.read(t).collect())) for t in ("departments", "jobs", "merged_ids")}
    assert Counter(map(tuple, jobs.repair_star_schema(spark, data_dir, wh).collect())) == want
    assert tables == {t: Counter(map(tuple, wh.read(t).collect())) for t in tables}


def test_names_are_shuffled_before_they_are_shortened(spark, monkeypatch):
    seen, find = [], people.connected_groups
    monkeypatch.setattr(people, "connected_groups", lambda links: seen.append(links) or find(links))
    rows = spark.createDataFrame([(1, "Ana Made Up"), (2, "Ana Mad Up"), (3, "Someone Else")], "id long, name string")
    found = people.duplicate_hires(rows.withColumns({"department_id": F.lit(1), "datetime": F.lit("2021-01-01").cast("timestamp")}))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2), (2, 1, 2)]
    before_the_shuffle = seen[0]._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert "left_out" not in before_the_shuffle
