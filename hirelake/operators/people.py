"""Questions about people: who was entered twice, what is held about one person, who moved."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.json_values import field, json_type, string_value
from hirelake.functions.text import normalized_name
from hirelake.operators.components import connected_groups, saved
from hirelake.operators.joins import spread
from hirelake.operators.migration import split_fields
from hirelake.operators.snapshots import taken_at
from hirelake.sources.requests import parse_bodies, request_elements
from hirelake.specs import EMPLOYEES

DAY = 24 * 3600 * 1_000_000     # microseconds
NODES_AT_ONCE = 50_000          # names of a day that a task compares; their shortened forms fit in memory


def duplicate_hires(employees: DataFrame) -> DataFrame:
    """People entered more than once: ``id``, ``person`` (smallest id of the group) and ``entries``.

    Two rows match when their normalised names are equal or one edit apart, in one
    department, at most 24 hours apart; groups are chains of matches. Rows with a null in
    any of these match nothing.

    No pairs of rows are compared. Rows with one name, department and day all match, so
    they are one node with its first and last time. Names that differ in one character are
    equal without it; names of which one has a character more are equal once it is left
    out. Nodes that meet so on one day are linked, and those of successive days if the
    closest times of the two days are near enough.
    """
    at = F.unix_micros(F.col("datetime").cast("timestamp"))
    rows = saved(employees.dropna(subset=["name", "datetime", "department_id"]).select(
        "id", "department_id", normalized_name("name").alias("name"), at.alias("at"), F.floor(at / DAY).alias("day")), "hires")
    node_key = ["department_id", "name", "day"]
    nodes = saved(rows.groupBy(*node_key).agg(F.min("id").alias("node"), F.min("at").alias("first"),
                                              F.max("at").alias("last"), F.count("*").alias("n")), "hires-by-day")

    # What is left of a name without a character has the name's first or last part. Nodes are
    # dealt by these parts and the names shortened afterwards, so that few rows are shuffled.
    def part_length(rest: F.Column) -> F.Column:
        return F.floor(rest / 4).cast("int") * 2

    size = F.length("name")
    own, shorter = part_length(size), part_length(F.greatest(size - 1, F.lit(0)))
    parts = F.transform(F.array_distinct(F.array(own, shorter)), lambda n: F.struct(
        n.alias("length"), (n == own).alias("whole"), ((n == shorter) & (size > 0)).alias("shortened")))
    dealt = nodes.select("*", F.inline(parts)).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("begins"))
    part = F.when(F.col("begins"), F.substring("name", F.lit(1), F.col("length"))).otherwise(
        F.substring("name", size - F.col("length") + 1, F.col("length")))
    tasks = max(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), nodes.count() // NODES_AT_ONCE)
    dealt = (dealt.select("department_id", "name", "node", "first", "last", "length", "whole", "shortened", "begins",
                          F.xxhash64("begins", part).alias("part")).repartition(tasks, "department_id", "part"))
    places = F.when(F.col("begins"), F.sequence(F.col("length") + 1, size)).otherwise(
        F.when(F.col("length") > 0, F.sequence(F.lit(1), F.col("length"))))
    left_out = F.concat(F.when(F.col("whole"), F.array(F.lit(0))).otherwise(F.array().cast("array<int>")),
                        F.coalesce(F.when(F.col("shortened"), places), F.array().cast("array<int>")))
    i = F.col("left_out")
    rest = F.when(i == 0, F.col("name")).otherwise(F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, size)))
    forms = (dealt.select("department_id", "part", "name", "node", "first", "last", F.explode(left_out).alias("left_out"))
             .select("department_id", "part", "node", "first", "last", F.floor(F.col("first") / DAY).alias("day"), "left_out", rest.alias("rest")))

    so_far = (Window.partitionBy("department_id", "part", "rest", "left_out").orderBy("day", "first")
              .rowsBetween(Window.unboundedPreceding, -1))
    by_day = Window.partitionBy("department_id", "part", "rest").orderBy("day")
    full = F.when(F.col("left_out") == 0, F.struct("first", "last", "node"))

    def full_name_on(day: int) -> F.Column:
        """The node named exactly ``rest``, ``day`` days from a row's own."""
        return F.max(full).over(by_day.rangeBetween(day, day))

    near = forms.select("node", "first", "last", "left_out", F.max(F.struct("last", "node")).over(so_far).alias("changed"),
                        *(full_name_on(d).alias(name) for d, name in ((-1, "before"), (0, "same_day"), (1, "after"))))
    longer = F.col("left_out") > 0
    partners = F.array(F.when(F.col("first") - F.col("changed.last") <= DAY, F.col("changed.node")),
                       F.when(longer & (F.col("first") - F.col("before.last") <= DAY), F.col("before.node")),
                       F.when(longer, F.col("same_day.node")),
                       F.when(longer & (F.col("after.first") - F.col("last") <= DAY), F.col("after.node")))
    links = near.select(F.col("node").alias("a"), F.explode(F.array_compact(partners)).alias("b"))

    groups = connected_groups(links)
    named = nodes.join(groups, "node", "left").select(*node_key, "n", F.coalesce("component", "node").alias("person"))
    sizes = named.groupBy("person").agg(F.sum("n").alias("entries")).where("entries > 1")
    return rows.join(named.join(sizes, "person"), node_key).select("id", "person", "entries")


def read_in_order(name: F.Column) -> F.Column:
    """``Last, First`` as ``First Last``; a name without exactly one comma as it is."""
    parts = F.split(name, ",")
    return F.when(F.size(parts) == 2, F.concat(parts[1], F.lit(" "), parts[0])).otherwise(name)


def person_records(name: str, employees: DataFrame, backup_rows: DataFrame, lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Every place that holds a record under ``name``: ``source, place, position, name``.

    Names compare without regard to case, spacing and Unicode form. History lines and
    request records count whether or not they were loaded. Redelivered requests give the
    same finds, so their bodies needn't be compared.
    """
    def held(rows: DataFrame, source: str, place: F.Column, position: str, stored: F.Column) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), place.cast("string").alias("place"),
                           F.col(position).cast("bigint").alias("position"), stored.alias("name"))

    history = split_fields(spread(lines.where(F.col("table_name") == EMPLOYEES.name)), EMPLOYEES)
    sent = request_elements(parse_bodies(spread(requests))).where("is_object").withColumn("value", field(F.col("element"), "name"))
    places = [held(employees, "employees", F.lit(None), "id", F.col("name")),
              held(backup_rows, "employee_backups", F.col("snapshot_name"), "id", F.col("name")),
              held(history, "history_lines", F.col("file_path"), "line_no", F.col("raw.name")),
              held(sent.where(json_type(F.col("value")) == "STRING"), "insert_requests", F.col("request_id"), "pos", string_value(F.col("value")))]
    wanted = employees.sparkSession.range(1).select(normalized_name(read_in_order(F.lit(name))).alias("wanted")).first()["wanted"]
    found = reduce(DataFrame.unionByName, places).where("name is not null")
    return found.where(normalized_name(read_in_order(F.col("name"))) == wanted).distinct()


def headcount_movements(backup_rows: DataFrame, departments: DataFrame) -> DataFrame:
    """Per pair of successive backups and department: headcount before and after, and how
    many joined, moved in, left the company or moved out. A null department is one too.

    Every record is put once before and once after a step between backups; one
    aggregation and one window over an id's few departments then tell where it was.
    """
    snapshot = F.struct(taken_at(F.col("snapshot_name")).alias("at"), "snapshot_name")
    listed = (backup_rows.select(snapshot.alias("s")).where("s.at is not null")
              .agg(F.array_sort(F.collect_set("s")).alias("snapshots")))
    place = F.array_position("snapshots", F.col("s")).cast("int")
    held = (backup_rows.select("id", F.col("department_id").cast("int").alias("department_id"), snapshot.alias("s"))
            .where("s.at is not null").withColumn("snapshots", listed.scalar())
            .select("id", "department_id", place.alias("place"), F.size("snapshots").alias("n")))
    sides = held.select("id", "department_id", "n", F.inline(F.array(
        F.struct(F.col("place").alias("step"), F.lit(True).alias("before")),
        F.struct((F.col("place") - 1).alias("step"), F.lit(False).alias("before"))))).where("step > 0 and step < n")
    here = sides.groupBy("step", "id", "department_id").agg(F.max("before").alias("before"), F.max(~F.col("before")).alias("after"))
    anywhere = Window.partitionBy("step", "id")
    moves = here.withColumns({"was": F.max("before").over(anywhere), "stays": F.max("after").over(anywhere)})
    came, went = F.col("after") & ~F.col("before"), F.col("before") & ~F.col("after")
    counts = moves.groupBy("step", "department_id").agg(
        F.count_if("before").alias("opening"), F.count_if(came & ~F.col("was")).alias("joined"),
        F.count_if(came & F.col("was")).alias("moved_in"), F.count_if(went & ~F.col("stays")).alias("left_company"),
        F.count_if(went & F.col("stays")).alias("moved_out"), F.count_if("after").alias("closing"))
    names = departments.select(F.col("id").cast("int").alias("department_id"), "department")
    return (counts.join(names, "department_id", "left").withColumn("snapshots", listed.scalar())
            .select(F.get("snapshots", F.col("step") - 1)["snapshot_name"].alias("from_snapshot"),
                    F.get("snapshots", F.col("step"))["snapshot_name"].alias("to_snapshot"), "department_id", "department",
                    "opening", "joined", "moved_in", "left_company", "moved_out", "closing"))
