"""Long chains of competing requests. All claims here are made up for the test."""

import os
import random
import re
from decimal import Decimal


from hirelake.operators.conflicts import resolve_conflicts
from hirelake.session import new_run_dir


def decided(spark, claims, **options):
    """Decisions, and how many tables were written for them."""
    rows = [(r, t, None, Decimal(i), []) for (r, t), ids in claims.items() for i in ids]
    checked = spark.createDataFrame(rows, "request_id long, table_name string, error string, id_value decimal(38,0), violations array<string>")
    work = new_run_dir(spark, "chain")
    none = checked.select("table_name", "id_value").where("false")
    out = resolve_conflicts(checked.select("request_id", "table_name").distinct(), checked, none, work, **options)
    return {r["request_id"]: r["accepted"] for r in out.collect()}, len(os.listdir(re.sub(r"\Afile:(//)?", "", work)))


def serial(claims):
    taken, out = set(), {}
    for (r, t), ids in sorted(claims.items()):
        own = {(t, i) for i in ids}
        out[r] = taken.isdisjoint(own)
        taken |= own if out[r] else set()
    return out


def test_a_long_chain_needs_no_more_writes_than_a_short_one(spark):
    chains = [{(r, "jobs"): [r, r + 1] for r in range(n)} for n in (2, 200)]
    (short, few), (long, many) = (decided(spark, c) for c in chains)
    assert (short, long) == tuple(map(serial, chains)) and many == few


def test_rounds_and_the_ordered_pass_agree(spark):
    rng = random.Random(3)
    claims = {(r, rng.choice(["jobs", "departments"])): rng.sample(range(60), rng.randint(1, 4)) for r in range(80)}
    want = serial(claims)
    for limit in (0, 40, 200_000):           # rounds alone, rounds first, none
        assert decided(spark, claims, serial_claims=limit)[0] == want
