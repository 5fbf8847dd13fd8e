"""Ingest of insert requests: validate, decide, insert, log rejects, report outcomes.

One narrow pass decodes every distinct request, explodes its elements and
checks and types each record by its table's rules; that pass is written once
to the work folder, because the rejects, the outcomes, the decisions and the
inserted rows all read it. Only the key checks and per-request summaries
shuffle. The decisions are written before anything is appended: they depend
on the target tables as they were, and a lazy plan evaluated after the append
would see its own rows as conflicts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.integers import in_int_range
from hirelake.functions.json_text import with_error
from hirelake.functions.json_values import is_object
from hirelake.operators.conflicts import failure_message, ids_in_tables, resolve_conflicts
from hirelake.operators.validation import check_columns, record_fields
from hirelake.sources.requests import distinct_requests, parse_bodies
from hirelake.specs import BATCH_OK, INVALID_REQUEST, SPECS, TableSpec


def record_checks(requests: DataFrame, specs: list[TableSpec]) -> DataFrame:
    """Every element of every distinct request, checked and typed in one pass.

    A request whose body is invalid or empty keeps one row with a null pos,
    so request-level counts come from the same data.
    """
    reqs = parse_bodies(distinct_requests(requests.where(F.col("table_name").isin([s.name for s in specs]))))
    exploded = reqs.select("request_id", "table_name", "valid_body",
                           F.when(F.col("valid_body"), F.size("elements")).alias("elements"),
                           F.posexplode_outer("elements").alias("pos", "e")).select(
        "*", F.col("e.value").alias("element"), F.col("e.text").alias("element_text")).drop("e")
    f = record_fields(specs)
    with_fields = exploded.select("*", is_object(F.col("element")).alias("is_object"), *f.columns())
    checks = check_columns(specs, f, typed=True)
    checked = with_fields.select("request_id", "table_name", "valid_body", "elements",
                                 F.col("pos").cast("int").alias("pos"), "is_object", *checks)
    masked = [F.when(F.col("is_object"), F.col(c)).alias(c) for c in checked.columns[6:]]
    return checked.select(*checked.columns[:6], *masked)


@dataclass
class IngestPlan:
    records: DataFrame      # output of record_checks, materialised
    decisions: DataFrame    # request_id, table_name, accepted, reason

    @property
    def requests(self) -> DataFrame:
        return self.records.select("request_id", "table_name", "valid_body", "elements").distinct()

    def all_validated(self) -> DataFrame:
        return self.records.where("is_object")

    def rejects(self) -> DataFrame:
        return (self.all_validated().where(F.col("error").isNotNull())
                .select("request_id", "table_name", "pos", "field", "error", "record"))

    def accepted(self) -> DataFrame:
        accepted = self.decisions.where("accepted").select("request_id")
        return self.all_validated().where(F.col("error").isNull()).join(accepted, "request_id", "left_semi")

    def sources(self) -> DataFrame:
        """For each inserted row the request and the position in it that it came from."""
        return self.accepted().select(
            "table_name", F.col("id_value").cast("bigint").alias("id"), F.lit("request").alias("source"),
            F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("int").alias("line_no"), "request_id", "pos")

    def inserted(self, table: str) -> DataFrame:
        spec = SPECS[table]
        return (self.accepted().where(F.col("table_name") == table)
                .select(*[F.col(f"v_{c.name}").cast(c.dtype).alias(c.name) for c in spec.columns]))

    def outcomes(self) -> DataFrame:
        counts = self.records.groupBy("request_id").agg(
            F.first("table_name").alias("table_name"),
            F.first("valid_body").alias("valid_body"),
            F.first("elements").alias("elements"),
            F.count_if(F.col("is_object")).alias("objects"),
            F.count_if(F.col("is_object") & F.col("error").isNull()).alias("valid"),
            F.count_if(F.col("error").isNotNull()).alias("invalid"))
        joined = counts.join(self.decisions.drop("table_name"), "request_id", "left")
        valid_body = F.col("valid_body")
        accepted = F.coalesce(F.col("accepted"), F.lit(True))
        zero = F.lit(0).cast("bigint")
        return joined.select(
            "request_id", "table_name",
            F.when(~valid_body, 400).when(~accepted, 400).otherwise(200).alias("status"),
            F.when(~valid_body, F.lit(INVALID_REQUEST))
             .when(~accepted, failure_message(F.col("reason")))
             .otherwise(F.lit(BATCH_OK)).alias("message"),
            F.when(valid_body & accepted, F.col("valid")).otherwise(zero).cast("bigint").alias("inserted"),
            F.when(valid_body, F.col("invalid")).otherwise(zero).cast("bigint").alias("rejected"),
            F.when(valid_body, F.col("elements") - F.col("objects"))
             .otherwise(zero).cast("bigint").alias("skipped"))

    def responses(self) -> DataFrame:
        """What each caller receives: request_id, status_code, JSON ``body`` and ``failed_positions``.

        A processed request lists its rejected records in input order, each as sent with
        its error added; a failed or invalid one only has its message. A request's rejects
        are bounded by its own size."""
        failed = self.rejects().select("request_id", F.struct("pos", with_error("record", "error").alias("record")).alias("failed"))
        failed = failed.groupBy("request_id").agg(F.sort_array(F.collect_list("failed")).alias("failed"))
        listed = F.when(F.col("status") == 200, F.col("failed"))
        message = F.to_json(F.struct("message"))
        records = F.coalesce(F.array_join(listed["record"], ","), F.lit(""))
        body = F.when(F.col("status") == 200, F.concat(F.left(message, F.length(message) - 1), F.lit(',"failed_transactions":['),
                                                       records, F.lit("]}"))).otherwise(message)
        return self.outcomes().join(failed, "request_id", "left").select(
            "request_id", F.col("status").alias("status_code"), body.alias("body"),
            F.coalesce(listed["pos"], F.array().cast("array<int>")).alias("failed_positions"))

    def failure_causes(self, tables: dict[str, DataFrame]) -> DataFrame:
        """Why each failed request failed: one row per valid record at fault and cause.

        ``unfit_value``: the record doesn't fit its columns. ``repeated_in_request``: another
        valid record of the request has its id. ``taken``: the id was in the table when the
        request's turn came; ``taken_by`` is the accepted request that had inserted it, or
        null if ``tables``, the rows before any request, held it. Only the accepted
        requests' ids matter for that, so one join after all decisions finds them.
        """
        key_value = F.col("id_value")
        # A boolean is held as 0 or 1, numbers that don't fit their column are not.
        boolean = F.array_contains("violations", "id") & in_int_range(key_value)
        digits = F.regexp_replace(F.from_json("record", "map<string,string>", {"mode": "PERMISSIVE"})["id"], r"\A-0+\z", "0")
        valid = self.all_validated().where(F.col("error").isNull()).select(
            "request_id", "table_name", "pos", "violations", F.when(~F.coalesce(boolean, F.lit(False)), key_value).alias("id_value"),
            # Beyond 38 digits only the text tells ids apart.
            F.when(key_value.isNull(), digits).otherwise(F.when(~boolean, key_value.cast("string"))).alias("id_text"))
        decided = self.decisions.select("request_id", "accepted")
        faulty = valid.join(decided.where("not accepted"), "request_id", "left_semi")
        unfit = faulty.where(F.size("violations") > 0).withColumn("cause", F.lit("unfit_value"))
        same_id = Window.partitionBy("request_id", "id_text")          # no larger than the request
        repeated = (faulty.where("id_text is not null").withColumn("n", F.count("*").over(same_id)).where("n > 1").drop("n")
                    .withColumn("cause", F.lit("repeated_in_request")))
        keys = ["table_name", "id_value"]
        before = ids_in_tables(faulty, existing_ids(tables)).distinct().withColumn("taken_by", F.lit(None).cast("long"))
        inserted = valid.join(decided.where("accepted"), "request_id", "left_semi").select(*keys, F.col("request_id").alias("taken_by"))
        taken = (faulty.join(before.unionByName(inserted), keys)
                 .where(F.col("taken_by").isNull() | (F.col("taken_by") < F.col("request_id"))).withColumn("cause", F.lit("taken")))
        return (unfit.unionByName(repeated).unionByName(taken, allowMissingColumns=True)
                .select("request_id", "table_name", "pos", "cause", F.col("id_value").try_cast("bigint").alias("id"), "taken_by"))


def existing_ids(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("table_name"), F.col("id").cast("decimal(38,0)").alias("id_value"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def plan_ingest(requests: DataFrame, tables: dict[str, DataFrame], work_dir: str,
                specs: list[TableSpec] | None = None) -> IngestPlan:
    """Check and decide ``requests`` against the current rows of ``tables``.

    ``tables`` maps each target table name to its current rows (its ids are
    what matters); only requests for those tables are considered. The checked
    records and the decisions are written under ``work_dir``.
    """
    spark = requests.sparkSession
    specs = specs or [SPECS[t] for t in tables]
    record_checks(requests, specs).write.parquet(f"{work_dir}/records")
    records = spark.read.parquet(f"{work_dir}/records")
    plan = IngestPlan(records, None)
    valid_requests = plan.requests.where("valid_body").select("request_id", "table_name")
    decisions = resolve_conflicts(valid_requests, plan.all_validated(),
                                  existing_ids({s.name: tables[s.name] for s in specs}),
                                  f"{work_dir}/conflicts")
    decisions.write.parquet(f"{work_dir}/decisions")
    plan.decisions = spark.read.parquet(f"{work_dir}/decisions")
    return plan


def load_plan(spark, work_dir: str) -> IngestPlan:
    """The plan whose records and decisions were written under ``work_dir``."""
    return IngestPlan(spark.read.parquet(f"{work_dir}/records"), spark.read.parquet(f"{work_dir}/decisions"))


def run_ingest(warehouse, requests: DataFrame, work_dir: str, tables: list[str] | None = None,
               trace: bool = False) -> IngestPlan:
    """Apply requests to the warehouse: append accepted records, rejects and outcomes.

    The checked records and decisions are committed under ``work_dir`` before
    anything is appended. Running again with the same ``work_dir`` after a
    failure resumes: the committed decisions are reused and only rows whose
    keys are still missing are appended. ``trace`` also notes the record each
    row came from, in the table ``sources``.
    """
    from hirelake.streaming.batches import append_saved, committed_work

    tables = tables or list(SPECS)
    for t in (*tables, "rejects", "outcomes"):
        warehouse.create(t)
    spark = requests.sparkSession
    work, replayed = committed_work(
        spark, work_dir, 0, lambda w: plan_ingest(requests, {t: warehouse.read(t) for t in tables}, w))
    plan = load_plan(spark, work)
    for t in tables:
        append_saved(warehouse, t, plan.inserted(t), [SPECS[t].key], replayed)
    if trace:
        append_saved(warehouse, "sources", plan.sources(), ["table_name", "id"], replayed)
    append_saved(warehouse, "rejects", plan.rejects(), ["request_id", "pos"], replayed)
    append_saved(warehouse, "outcomes", plan.outcomes(), ["request_id"], replayed)
    return plan
