"""Migration of headerless CSV history into the typed tables.

Each physical line is split with Spark's CSV parser (comma separator, double
quote, doubled quote as escape); missing trailing fields and empty fields are
null, extra fields are ignored. Integer fields are optionally signed decimal
digits with surrounding white space; times have one of two fixed shapes. A
line is quarantined, by the first reason that applies, when its id is not an
integer, lies outside 32 bits, a text field is over 255 characters, or its id
already occurs on a line kept earlier in (landed_at, file_path, line_no) order
or in the target table.

The first-line-wins rule is an aggregation (min of the ordering key per id)
joined back, not a window: a window partitioned by id would put every line of
a hot id into one task, while the aggregation combines map-side and the join
back is split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.integers import in_int_range, integer_text_value, is_integer_text
from hirelake.functions.times import HISTORY_DATETIME_SHAPE, parse_wallclock
from hirelake.operators.joins import spread
from hirelake.specs import TEXT_MAX, TableSpec

CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

BAD_KEY = "bad_key"
KEY_OUT_OF_RANGE = "key_out_of_range"
TOO_LONG = "too_long"
DUPLICATE_KEY = "duplicate_key"


def split_fields(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Non-empty lines with their raw text fields as ``raw.<column>``."""
    schema = ", ".join(f"`{c}` STRING" for c in spec.column_names)
    return (lines.where(F.col("line") != "")
            .withColumn("raw", F.from_csv(F.col("line"), schema, CSV_OPTIONS)))


def typed_field(spec_col, raw: F.Column) -> F.Column:
    if spec_col.check == "int":
        return integer_text_value(raw).try_cast(spec_col.dtype)
    if spec_col.check == "datetime":
        return parse_wallclock(raw, HISTORY_DATETIME_SHAPE)
    return raw


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Adds the typed columns, ``id_value`` and the line's own quarantine reason.

    The reason here covers the key and width rules; duplicates are decided by
    :func:`classify_lines`.
    """
    split = split_fields(lines, spec)
    key_value = integer_text_value(F.col(f"raw.{spec.key}"))
    too_long = F.lit(False)
    for c in spec.text_columns:
        too_long = too_long | F.coalesce(F.length(F.col(f"raw.{c}")) > TEXT_MAX, F.lit(False))
    reason = (F.when(~is_integer_text(F.col(f"raw.{spec.key}")), F.lit(BAD_KEY))
              .when(~F.coalesce(in_int_range(key_value), F.lit(False)), F.lit(KEY_OUT_OF_RANGE))
              .when(too_long, F.lit(TOO_LONG)))
    typed = [typed_field(c, F.col(f"raw.{c.name}")).alias(c.name) for c in spec.columns]
    return split.select("table_name", "file_path", "line_no", "line", "landed_at", "raw",
                        key_value.alias("id_value"), reason.alias("reason"), *typed)


def rank_duplicates(parsed: DataFrame, loaded_ids: DataFrame | None = None) -> DataFrame:
    """Add the duplicate rule to parsed lines: among lines passing the key and
    width rules, the first in (landed_at, file_path, line_no) order keeps an
    id; later ones, and lines whose id ``loaded_ids`` (column ``id_value``)
    already holds, are duplicates. One left join, no union, so the parsed
    input is read once per side."""
    order = F.struct("landed_at", "file_path", "line_no")
    first = (parsed.where(F.col("reason").isNull())
             .groupBy("id_value").agg(F.min(order).alias("first_line")))
    ranked = parsed.join(first, "id_value", "left")
    duplicate = F.when(F.col("first_line").isNotNull() & (order != F.col("first_line")), F.lit(DUPLICATE_KEY))
    if loaded_ids is not None:
        seen = loaded_ids.select("id_value").distinct().withColumn("seen", F.lit(True))
        ranked = ranked.join(seen, "id_value", "left")
        duplicate = F.when(F.col("seen"), F.lit(DUPLICATE_KEY)).otherwise(duplicate)
    return ranked.withColumn("reason", F.coalesce(F.col("reason"), duplicate)).drop("first_line", "seen")


def classify_lines(lines: DataFrame, spec: TableSpec, loaded_ids: DataFrame | None = None) -> DataFrame:
    """Every non-empty line with ``reason`` null (kept) or its quarantine reason."""
    return rank_duplicates(parse_lines(spread(lines), spec), loaded_ids)


def kept_rows(classified: DataFrame, spec: TableSpec) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*spec.column_names)


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "table_name", "file_path", "line_no", "reason", "line", "landed_at")


def field_failures(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Per typed column: values present (non-empty) and those that type to null.

    An id beyond 32 bits still converts to a number, so it is not a failure.
    """
    split = split_fields(spread(lines), spec)
    aggs = []
    for c in spec.columns:
        if c.check not in ("int", "datetime"):
            continue
        raw = F.col(f"raw.{c.name}")
        typed = F.when(is_integer_text(raw), raw) if c.name == spec.key else typed_field(c, raw)
        aggs.append(F.struct(F.lit(c.name).alias("column_name"),
                             F.count(raw).alias("present"),
                             F.count_if(raw.isNotNull() & typed.isNull()).alias("failed")))
    return (split.agg(F.array(*aggs).alias("cols"))
            .select(F.explode("cols").alias("c"))
            .select(F.lit(spec.name).alias("table_name"), "c.column_name", "c.present", "c.failed"))


def file_inventory(classified: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Per file of ``lines``, by default the classified ones: arrival time, non-empty lines, and how many were loaded or
    quarantined. A file of empty lines counts 0."""
    files = (classified if lines is None else lines).groupBy("table_name", "file_path").agg(F.min("landed_at").alias("landed_at"))
    counts = classified.groupBy("table_name", "file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"))
    return files.join(counts, ["table_name", "file_path"], "left").na.fill(0, ["lines", "loaded", "quarantined"])


def line_sources(classified: DataFrame, spec: TableSpec) -> DataFrame:
    """For each loaded row the history line it came from."""
    return classified.where(F.col("reason").isNull()).select(
        "table_name", F.col(spec.key).cast("bigint").alias("id"), F.lit("history").alias("source"), "file_path", "line_no",
        F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("int").alias("pos"))


def run_migration(warehouse, lines: DataFrame, spec: TableSpec, work_dir: str | None = None, trace: bool = False) -> DataFrame:
    """Load the lines of files not loaded before into ``spec``'s table.

    Creates the target, quarantine and file log tables if absent. The lines
    are parsed once and classified against the ids the target holds, and the
    classification is committed under ``work_dir`` before the appends. Running
    again with the same ``work_dir`` after a failure resumes from it and
    appends only what is missing. ``trace`` also notes the line each row came from, in the
    table ``sources``. Returns the per-file inventory of the run.
    """
    import uuid

    from hirelake.streaming.batches import append_saved, committed_work

    spark = lines.sparkSession
    work_dir = work_dir or f"{warehouse.root}/_work/migrate-{spec.name}-{uuid.uuid4().hex[:12]}"
    for t in (spec.name, "quarantine", "loaded_files"):
        warehouse.create(t)

    def classify(work: str) -> None:
        done = warehouse.read("loaded_files").where(F.col("table_name") == spec.name).select("file_path")
        new_lines = lines.where(F.col("table_name") == spec.name).join(done, "file_path", "left_anti")
        loaded_ids = warehouse.read(spec.name).select(F.col(spec.key).cast("decimal(38,0)").alias("id_value"))
        parse_lines(spread(new_lines), spec).drop("raw").write.parquet(f"{work}/parsed")
        rank_duplicates(spark.read.parquet(f"{work}/parsed"), loaded_ids).write.parquet(f"{work}/classified")

    work, replayed = committed_work(spark, work_dir, 0, classify)
    classified = spark.read.parquet(f"{work}/classified")
    append_saved(warehouse, spec.name, kept_rows(classified, spec), [spec.key], replayed)
    if trace:
        append_saved(warehouse, "sources", line_sources(classified, spec), ["table_name", "id"], replayed)
    append_saved(warehouse, "quarantine", quarantined(classified), ["file_path", "line_no"], replayed)
    inventory = file_inventory(classified)
    append_saved(warehouse, "loaded_files", inventory, ["file_path"], replayed)
    return inventory
