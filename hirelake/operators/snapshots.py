"""Backups of the hiring tables as immutable Avro snapshots, and restores.

A snapshot is a directory named ``<table>_backup_<yyyy-MM-ddTHH-mm-ss>`` (the
backup's start time in UTC) holding Avro parts whose rows are in id order: the
rows are range-partitioned on id and sorted within each part, so many tasks
write in parallel and the parts, read in name order, are globally sorted. A
name already taken is an error; nothing is ever overwritten.

A restore reads one snapshot, types it (times stored as text in one of the
accepted shapes become wall-clock timestamps), checks all of it, and only then
replaces the table's rows, keeping the table's definition.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.integers import in_int_range
from hirelake.functions.times import SNAPSHOT_DATETIME_SHAPE, parse_wallclock
from hirelake.specs import TEXT_MAX, TableSpec

# Spark's built-in Avro source, addressed by class name (the short name
# "avro" needs the external spark-avro package to be registered).
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

SNAPSHOT_TIME_FORMAT = "%Y-%m-%dT%H-%M-%S"


def snapshot_name(table: str, at: dt.datetime) -> str:
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return f"{table}_backup_{at.strftime(SNAPSHOT_TIME_FORMAT)}"


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def write_snapshot(rows: DataFrame, path: str, key: str = "id", partitions: int | None = None) -> None:
    """Write rows as Avro parts in key order; fails if ``path`` exists."""
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(n, key).sortWithinPartitions(key)
     .write.format(AVRO).mode("errorifexists").save(path))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO).load(path)


def backup(spark: SparkSession, rows: DataFrame, root: str, table: str,
           at: dt.datetime | None = None) -> tuple[str, str]:
    """Back up ``rows`` of ``table`` into a new snapshot under ``root``; returns (name, path)."""
    name = snapshot_name(table, at or now_utc())
    path = f"{root.rstrip('/')}/{name}"
    write_snapshot(rows, path)
    return name, path


def conform(snapshot: DataFrame, spec: TableSpec, keep: tuple[F.Column, ...] = ()) -> DataFrame:
    """Cast snapshot columns by name to the table's types.

    A text ``datetime`` is read as ``yyyy-MM-dd``, ``T`` or space, ``HH:mm:ss``
    and an optional fraction of up to six digits; other text becomes null.
    Integer columns are kept as BIGINT here so out-of-range values can be seen
    by :func:`snapshot_problems` before they are narrowed. ``keep`` adds columns.
    """
    cols = []
    fields = {f.name: f.dataType for f in snapshot.schema}
    for c in spec.columns:
        src = F.col(c.name)
        if c.check == "datetime" and isinstance(fields.get(c.name), T.StringType):
            cols.append(parse_wallclock(src, SNAPSHOT_DATETIME_SHAPE).alias(c.name))
        elif c.check == "int":
            cols.append(src.cast("bigint").alias(c.name))
        else:
            cols.append(src.cast(c.dtype).alias(c.name))
    return snapshot.select(*cols, *keep)


def row_problems(spec: TableSpec) -> F.Column:
    """True for a row that cannot be stored: null key, integer outside 32 bits, long text."""
    bad = F.col(spec.key).isNull()
    for c in spec.columns:
        if c.check == "int":
            bad = bad | ~F.coalesce(in_int_range(F.col(c.name)), F.lit(True))
        elif c.check in ("text", "name"):
            bad = bad | F.coalesce(F.length(c.name) > TEXT_MAX, F.lit(False))
    return bad


def snapshot_problems(conformed: DataFrame, spec: TableSpec) -> dict[str, int]:
    """Counts of what makes a snapshot unrestorable (one aggregation plus one for repeats)."""
    row = conformed.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(row_problems(spec)).alias("bad_rows")).first()
    repeated = (conformed.where(F.col(spec.key).isNotNull()).groupBy(spec.key).count()
                .where("count > 1").limit(1).count())
    return {"rows": row["rows"], "bad_rows": row["bad_rows"], "repeated_ids": repeated}


class SnapshotRefused(Exception):
    pass


def restore(warehouse, spec: TableSpec, snapshot: DataFrame | None) -> DataFrame:
    """Replace the rows of ``spec``'s table with a checked snapshot.

    The snapshot is typed and written to the work folder, every row is checked, and only a
    clean snapshot replaces the table. A missing snapshot (None) or an
    invalid one raises :class:`SnapshotRefused` and leaves the table as it was.
    """
    if snapshot is None:
        raise SnapshotRefused(f"no snapshot for {spec.name}")
    work = f"{warehouse.root}/_work/restore-{spec.name}-{uuid.uuid4().hex[:12]}"
    conform(snapshot, spec).write.parquet(work)
    conformed = snapshot.sparkSession.read.parquet(work)
    problems = snapshot_problems(conformed, spec)
    if problems["bad_rows"] or problems["repeated_ids"]:
        raise SnapshotRefused(f"snapshot for {spec.name} is not restorable: {problems}")
    warehouse.replace(spec.name, conformed)
    return warehouse.read(spec.name)


# ---------------------------------------------------------------- snapshot catalogs

def taken_at(snapshot: F.Column) -> F.Column:
    """The time in a snapshot's name, null for another name."""
    return F.try_to_timestamp(F.regexp_extract(snapshot, r"_backup_([0-9T-]+)\z", 1), F.lit("yyyy-MM-dd'T'HH-mm-ss"))


def record_history(backup_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Every version of every record with the time it held, from all snapshots of a table.

    A version is a distinct row. It holds from the first of successive snapshots that have
    it (``valid_from``) until the next snapshot without it (``valid_to``, null if there is
    none yet); one that returns later has another row. A version's snapshots are gathered
    in one aggregation, whose groups are no larger than the number of snapshots.
    """
    rows = conform(backup_rows, spec, keep=(taken_at(F.col("snapshot_name")).alias("at"),)).where("at is not null")
    times = (backup_rows.select(taken_at(F.col("snapshot_name")).alias("at")).agg(F.array_sort(F.collect_set("at")).alias("times")))
    versions = rows.groupBy(*spec.column_names).agg(F.array_sort(F.collect_set("at")).alias("held"))

    def neighbour(step: int):
        return lambda at: F.get("times", F.array_position("times", at).cast("int") - 1 + step)

    def not_held(at: F.Column) -> F.Column:
        return at.isNull() | ~F.coalesce(F.array_contains("held", at), F.lit(False))

    before, after = neighbour(-1), neighbour(1)
    firsts = F.filter("held", lambda at: not_held(before(at)))
    ends = F.transform(F.filter("held", lambda at: not_held(after(at))), after)
    runs = F.explode(F.arrays_zip(firsts.alias("valid_from"), ends.alias("valid_to")))
    return (versions.withColumn("times", times.scalar()).select(*spec.column_names, runs.alias("run"))
            .select(*(F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns), "run.valid_from", "run.valid_to"))

def snapshot_catalog(backup_rows: DataFrame) -> DataFrame:
    """One row per snapshot name: table, time taken (UTC), rows, distinct ids."""
    name = F.col("snapshot_name")
    return backup_rows.groupBy("snapshot_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids")).select(
        "snapshot_name",
        F.regexp_extract(name, r"\A(.+)_backup_", 1).alias("table_name"),
        F.to_timestamp(F.regexp_extract(name, r"_backup_([0-9T-]+)\z", 1),
                       "yyyy-MM-dd'T'HH-mm-ss").alias("taken_at"),
        "rows", "distinct_ids")


def snapshot_health(backup_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Per snapshot: rows, null ids, repeated ids, unstorable rows, unreadable times, restorable."""
    raw_time = F.col("datetime")
    parsed_time = parse_wallclock(raw_time, SNAPSHOT_DATETIME_SHAPE)
    unstorable = F.lit(False)
    for c in spec.columns:
        if c.check == "int":
            unstorable = unstorable | ~F.coalesce(in_int_range(F.col(c.name)), F.lit(True))
        elif c.check in ("text", "name"):
            unstorable = unstorable | F.coalesce(F.length(c.name) > TEXT_MAX, F.lit(False))
    per_row = backup_rows.groupBy("snapshot_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(unstorable).alias("out_of_range"),
        F.count_if(raw_time.isNotNull() & parsed_time.isNull()).alias("bad_datetimes"))
    repeats = (backup_rows.where(F.col("id").isNotNull()).groupBy("snapshot_name", "id").count()
               .where("count > 1").groupBy("snapshot_name").agg(F.count(F.lit(1)).alias("repeated_ids")))
    return (per_row.join(repeats, "snapshot_name", "left")
            .select("snapshot_name", "rows", "null_ids",
                    F.coalesce("repeated_ids", F.lit(0)).cast("bigint").alias("repeated_ids"),
                    "out_of_range", "bad_datetimes")
            .withColumn("restorable", (F.col("null_ids") == 0) & (F.col("repeated_ids") == 0)
                        & (F.col("out_of_range") == 0)))


def typed_snapshot_rows(backup_rows: DataFrame, snapshot: str, spec: TableSpec) -> DataFrame:
    """The typed, de-duplicated rows of one snapshot held in a backup-rows table."""
    return conform(backup_rows.where(F.col("snapshot_name") == snapshot), spec).distinct()


def diff_rows(older: DataFrame, newer: DataFrame, spec: TableSpec) -> DataFrame:
    """Per id with a difference: added, removed, changed, or ambiguous.

    Both sides are typed rows with identical rows already merged; an id that
    still has two different rows on either side is ambiguous. Values compare
    null-safely, column by column.
    """
    key = spec.key
    others = [c for c in spec.column_names if c != key]

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.count(F.lit(1)).alias(f"{tag}_n"),
            F.first(F.struct(*others)).alias(f"{tag}_row"))

    o, n = side(older, "o"), side(newer, "n")
    joined = o.join(n, key, "full_outer")
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"o_row.{c}").eqNullSafe(F.col(f"n_row.{c}"))
    change = (F.when((F.col("o_n") > 1) | (F.col("n_n") > 1), "ambiguous")
              .when(F.col("o_n").isNull(), "added")
              .when(F.col("n_n").isNull(), "removed")
              .when(~same, "changed"))
    return (joined.select(F.col(key).cast("bigint").alias("id"), change.alias("change"))
            .where(F.col("change").isNotNull()))
