"""Which insert requests commit when requests compete for the same ids.

Requests take effect one at a time in request_id order, all or nothing. A
request fails when one of its valid records cannot be stored, when two of its
valid records share an id, when a valid record's id is already in the table,
or when an earlier *accepted* request took one of its ids. A failed request
frees its ids, so "earliest claim wins" is wrong: ids {1,2}, {2,3}, {3} give
accept, fail, accept.

The serial order is reproduced with set operations. Requests whose ids nobody
else claims are decided at once. Among the rest, every round accepts each
undecided request that is the earliest undecided claimant of all its ids (all
earlier claimants of those ids have failed, so it must commit) and fails every
undecided request sharing an id with one accepted in that round. The globally
earliest undecided request is always accepted, so every round makes progress;
conflict-free input needs no round at all. Each round is a few joins and
aggregations over the contested claims only, written as one small table in
the work folder so the lineage stays short.

A chain of requests that each share an id with the next would need a round for
every second link. So as soon as few enough claims are left for one task,
which is at once for most inputs, that task decides them one request at a time.
"""

from __future__ import annotations

import sys
from itertools import count

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.joins import BROADCAST_ROW_LIMIT
from hirelake.specs import INSERT_FAILED

REASONS = {
    "unstorable": "a value does not fit its column",
    "repeated": "an id repeats within the request",
    "in_table": "an id already exists in the table",
    # The same text: which of the two it is depends on how requests are cut into batches.
    "taken": "an id already exists in the table",
}
_STATIC_ORDER = ("unstorable", "repeated", "in_table")
# Contested claims that one task decides in order; they take some tens of megabytes.
SERIAL_CLAIMS = 200_000

# Ship this module's Python helpers to the executors by value, so tasks do not
# depend on the package being installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decide_in_order(claims: pd.DataFrame) -> pd.DataFrame:
    """Accept each request of one table whose ids no earlier accepted request has."""
    taken, decided = set(), []
    for request_id, ids in claims.groupby("request_id", sort=True)["id_value"]:
        ids = set(ids)
        accepted = taken.isdisjoint(ids)
        if accepted:
            taken |= ids
        decided.append((request_id, accepted))
    return pd.DataFrame(decided, columns=["request_id", "accepted"])


def _reason_rows(df: DataFrame, code: str) -> DataFrame:
    return df.select("request_id", F.lit(code).alias("reason")).distinct()


def ids_in_tables(claimed: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Claimed (table_name, id_value) pairs that the tables already hold.

    The claimed ids of a batch are usually far fewer than the ids of the
    tables. When the claimed rows are under the broadcast bound, their
    distinct ids are broadcast and the table ids stream past them with no
    shuffle; the bound is checked on the rows before de-duplication, which
    needs no shuffle and stops early. Above it both sides are shuffled on the
    key.
    """
    keys = ["table_name", "id_value"]
    ids = claimed.select(*keys)
    if ids.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT:
        return existing_ids.join(F.broadcast(ids.distinct()), keys, "left_semi")
    return existing_ids.join(ids.distinct(), keys, "left_semi")


def resolve_conflicts(requests: DataFrame, validated: DataFrame, existing_ids: DataFrame,
                      work_dir: str, serial_claims: int = SERIAL_CLAIMS) -> DataFrame:
    """Decide every request; intermediate state is written under ``work_dir``.

    ``requests``: request_id, table_name for each distinct request with a valid body.
    ``validated``: request_id, table_name, error, id_value, violations per object record.
    ``existing_ids``: table_name, id_value of rows already in the target tables.
    Returns request_id, table_name, accepted, reason (null when accepted).
    """
    spark = requests.sparkSession
    valid = validated.where(F.col("error").isNull()).select(
        "request_id", "table_name", "id_value", "violations")

    unstorable = _reason_rows(valid.where(F.size("violations") > 0), "unstorable")
    repeated = _reason_rows(valid.groupBy("request_id", "table_name", "id_value")
                            .agg(F.count(F.lit(1)).alias("n")).where("n > 1 and id_value is not null"), "repeated")
    taken_before = ids_in_tables(valid, existing_ids)
    in_table = _reason_rows(valid.join(taken_before, ["table_name", "id_value"], "left_semi"), "in_table")
    rank = F.array_position(F.array(*[F.lit(r) for r in _STATIC_ORDER]), F.col("reason"))
    static_fail = (unstorable.unionByName(repeated).unionByName(in_table)
                   .groupBy("request_id").agg(F.min(rank).alias("rank"))
                   .select("request_id", F.element_at(F.array(*[F.lit(r) for r in _STATIC_ORDER]),
                                                      F.col("rank").cast("int")).alias("reason")))
    static_fail.write.parquet(f"{work_dir}/static_fail")
    static_fail = spark.read.parquet(f"{work_dir}/static_fail")

    claims = (valid.join(static_fail, "request_id", "left_anti")
              .select("table_name", "id_value", "request_id").distinct())
    contested_ids = (claims.groupBy("table_name", "id_value")
                     .agg(F.count(F.lit(1)).alias("claimants")).where("claimants > 1")
                     .drop("claimants"))
    claims.join(contested_ids, ["table_name", "id_value"], "left_semi").write.parquet(f"{work_dir}/contested")
    live = spark.read.parquet(f"{work_dir}/contested")

    # Each round reads only the claims still undecided, and decides at least the smallest request.
    decided = None
    for round_no in count():
        left = live.limit(serial_claims + 1).count()
        if not left:
            break
        if left <= serial_claims:
            path = f"{work_dir}/in_order"
            live.groupBy("table_name").applyInPandas(decide_in_order, "request_id long, accepted boolean").write.parquet(path)
            done = spark.read.parquet(path)
            decided = done if decided is None else decided.unionByName(done)
            break
        undecided = live.select("request_id").distinct()
        first = live.groupBy("table_name", "id_value").agg(F.min("request_id").alias("first_claimant"))
        not_first = (live.join(first, ["table_name", "id_value"])
                     .where(F.col("request_id") != F.col("first_claimant")).select("request_id"))
        accepted_now = undecided.join(not_first, "request_id", "left_anti")
        accepted_ids = live.join(accepted_now, "request_id", "left_semi").select("table_name", "id_value")
        failed_now = (live.join(accepted_ids, ["table_name", "id_value"], "left_semi")
                      .join(accepted_now, "request_id", "left_anti").select("request_id").distinct())
        this_round = (accepted_now.select("request_id", F.lit(True).alias("accepted"))
                      .unionByName(failed_now.select("request_id", F.lit(False).alias("accepted"))))
        path = f"{work_dir}/round={round_no}"
        this_round.write.parquet(path)
        done = spark.read.parquet(path)
        decided = done if decided is None else decided.unionByName(done)
        live.join(done, "request_id", "left_anti").write.parquet(f"{work_dir}/live={round_no}")
        live = spark.read.parquet(f"{work_dir}/live={round_no}")

    failed = static_fail
    if decided is not None:
        failed = failed.unionByName(decided.where(~F.col("accepted"))
                                    .select("request_id", F.lit("taken").alias("reason")))
    return (requests.select("request_id", "table_name")
            .join(failed, "request_id", "left")
            .select("request_id", "table_name", F.col("reason").isNull().alias("accepted"), "reason"))


def failure_message(reason: F.Column) -> F.Column:
    texts = F.create_map(*[x for k, v in REASONS.items() for x in (F.lit(k), F.lit(v))])
    return F.concat(F.lit(INSERT_FAILED + ": "), texts[reason])
