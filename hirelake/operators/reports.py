"""Hiring reports over the employees fact table and its two dimensions.

Every report aggregates the fact table by raw keys first (a partial, map-side
aggregation, so one hot job or department never lands in a single task) and
only then joins the small per-key counts to the dimensions. Filters on the
hire year are half-open timestamp ranges, which Parquet can use to skip row
groups. Comparisons with a mean are equi-joins on the year, never cross joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import label
from hirelake.functions.times import in_year, quarter_counts
from hirelake.operators.joins import bounded_broadcast

QUARTER_COLUMNS = [f"q{q}_employee_count" for q in (1, 2, 3, 4)]


def _departments(departments: DataFrame) -> DataFrame:
    return bounded_broadcast(departments.select(F.col("id").alias("department_key"), "department"))


def _jobs(jobs: DataFrame) -> DataFrame:
    return bounded_broadcast(jobs.select(F.col("id").alias("job_key"), "job"))


def hires_in_year(employees: DataFrame, year: int) -> DataFrame:
    return employees.where(in_year("datetime", year))


# ---------------------------------------------------------------- quarterly report

def quarterly_counts_by_ids(hires: DataFrame, by_year: bool = False) -> DataFrame:
    """Per (department_id, job_id[, year]) quarter counts; null keys dropped early."""
    keys = (["year"] if by_year else []) + ["department_id", "job_id"]
    hires = hires.where(F.col("department_id").isNotNull() & F.col("job_id").isNotNull())
    if by_year:
        hires = hires.where(F.col("datetime").isNotNull()).withColumn("year", F.year("datetime"))
    return hires.groupBy(*keys).agg(*quarter_counts("datetime"))


def name_quarterly(counts: DataFrame, departments: DataFrame, jobs: DataFrame,
                   by_year: bool = False) -> DataFrame:
    """Join id-level quarter counts to the dimensions and merge by stored names."""
    joined = (counts
              .join(_departments(departments), F.col("department_id") == F.col("department_key"))
              .join(_jobs(jobs), F.col("job_id") == F.col("job_key")))
    keys = (["year"] if by_year else []) + ["department", "job"]
    return joined.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in QUARTER_COLUMNS])


def hires_by_quarter(employees: DataFrame, departments: DataFrame, jobs: DataFrame,
                     year: int = 2021, ordered: bool = True) -> DataFrame:
    """Hires per department and job name in one year, as four quarter counts.

    Ordered by department, then job, by code point with nulls last.
    """
    report = name_quarterly(quarterly_counts_by_ids(hires_in_year(employees, year)),
                            departments, jobs)
    if ordered:
        report = report.orderBy(F.asc_nulls_last("department"), F.asc_nulls_last("job"))
    return report


def hires_by_quarter_all_years(employees: DataFrame, departments: DataFrame,
                               jobs: DataFrame) -> DataFrame:
    counts = quarterly_counts_by_ids(employees, by_year=True)
    return (name_quarterly(counts, departments, jobs, by_year=True)
            .select("year", "department", "job", *QUARTER_COLUMNS))


def quarter_matrix(report: DataFrame) -> DataFrame:
    """The quarterly report with one ``department-job`` label per row, for a heatmap."""
    return report.select(label("department", "job").alias("label"), *QUARTER_COLUMNS)


def _quarters_long(report: DataFrame) -> DataFrame:
    return report.unpivot(["department", "job"], QUARTER_COLUMNS, "column", "count")


def quarter_statistics(report: DataFrame) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max per quarter column.

    One global aggregation (empty input still yields one row of counts 0),
    then reshaped into one row per column.
    """
    aggs = []
    for i, c in enumerate(QUARTER_COLUMNS):
        v = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column"),
            F.count(v).alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("p"),
            F.max(v).alias("max"),
        ).alias(f"s{i}"))
    stats = report.agg(*aggs)
    rows = stats.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(4)])).alias("s"))
    return rows.select(
        F.col("s.column").alias("column"), F.col("s.count").cast("bigint").alias("count"),
        F.col("s.mean").alias("mean"), F.col("s.std").alias("std"), F.col("s.min").alias("min"),
        F.get(F.col("s.p"), 0).alias("p25"), F.get(F.col("s.p"), 1).alias("p50"),
        F.get(F.col("s.p"), 2).alias("p75"), F.col("s.max").alias("max"))


def top_role_per_quarter(report: DataFrame) -> DataFrame:
    """Per quarter, every department-job pair with the quarter's largest count (ties kept)."""
    long = (_quarters_long(report)
            .withColumn("quarter", F.substring("column", 2, 1).cast("int"))
            .where(F.col("count") > 0))
    best = long.groupBy("quarter").agg(F.max("count").alias("count"))
    return (long.join(best, ["quarter", "count"])
            .select("quarter", "department", "job", F.col("count").cast("bigint")))


# ---------------------------------------------------------------- per-department counts

def department_counts_by_year(employees: DataFrame, departments: DataFrame,
                              year: int | None = None) -> DataFrame:
    """(year, department_id, department, department_employee_count) for matched departments."""
    hires = employees.where(F.col("datetime").isNotNull() & F.col("department_id").isNotNull())
    if year is not None:
        hires = hires_in_year(hires, year)
    counts = (hires.groupBy(F.year("datetime").alias("year"), "department_id")
              .agg(F.count(F.lit(1)).alias("department_employee_count")))
    return (counts.join(_departments(departments), F.col("department_id") == F.col("department_key"))
            .select("year", F.col("department_id").cast("int"), "department",
                    "department_employee_count"))


def hires_per_department(employees: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    return department_counts_by_year(employees, departments, year).drop("year")


def department_hire_mean(employees: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """One row: hiring departments, their hires and the mean (null with no hires)."""
    counts = department_counts_by_year(employees, departments, year)
    return counts.agg(
        F.count(F.lit(1)).alias("departments"),
        F.coalesce(F.sum("department_employee_count"), F.lit(0)).cast("bigint").alias("hires"),
        F.avg(F.col("department_employee_count").cast("double")).alias("mean_employee_count"))


def above_year_mean(counts: DataFrame, count_col: str) -> DataFrame:
    """Rows strictly above the mean of ``count_col`` within their year (equi-join on year)."""
    means = counts.groupBy("year").agg(F.avg(F.col(count_col).cast("double")).alias("mean_employee_count"))
    return (counts.join(means, "year")
            .where(F.col(count_col) > F.col("mean_employee_count")))


def departments_above_mean_by_year(employees: DataFrame, departments: DataFrame) -> DataFrame:
    counts = department_counts_by_year(employees, departments)
    return above_year_mean(counts, "department_employee_count").select(
        "year", "department_id", "department", "department_employee_count", "mean_employee_count")


def departments_above_mean(employees: DataFrame, departments: DataFrame, year: int = 2021,
                           ordered: bool = True) -> DataFrame:
    """Departments with hires in the year strictly above the mean over hiring departments."""
    counts = department_counts_by_year(employees, departments, year)
    report = above_year_mean(counts, "department_employee_count").select(
        "department_id", "department", "department_employee_count")
    if ordered:
        report = report.orderBy(F.desc("department_employee_count"), "department_id")
    return report


def job_counts_by_year(employees: DataFrame, jobs: DataFrame, year: int | None = None) -> DataFrame:
    hires = employees.where(F.col("datetime").isNotNull() & F.col("job_id").isNotNull())
    if year is not None:
        hires = hires_in_year(hires, year)
    counts = (hires.groupBy(F.year("datetime").alias("year"), "job_id")
              .agg(F.count(F.lit(1)).alias("job_employee_count")))
    return (counts.join(_jobs(jobs), F.col("job_id") == F.col("job_key"))
            .select("year", F.col("job_id").cast("int"), "job", "job_employee_count"))


def jobs_above_mean(employees: DataFrame, jobs: DataFrame, year: int = 2021) -> DataFrame:
    counts = job_counts_by_year(employees, jobs, year)
    return (above_year_mean(counts, "job_employee_count")
            .select("job_id", "job", "job_employee_count")
            .orderBy(F.desc("job_employee_count"), "job_id"))


def department_hire_share(employees: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    counts = department_counts_by_year(employees, departments, year)
    totals = counts.groupBy("year").agg(F.sum("department_employee_count").alias("total"))
    return (counts.join(totals, "year")
            .select("department_id", "department",
                    F.col("department_employee_count").alias("hires"),
                    (F.col("department_employee_count") / F.col("total")).alias("share")))


def top_jobs_by_hires(employees: DataFrame, jobs: DataFrame, year: int = 2021, k: int = 10) -> DataFrame:
    """Jobs ranked by hires in the year; rank = 1 + jobs with strictly more hires; ties at k kept.

    The ranking window runs over the distinct count values only (one row per
    value, with how many jobs share it), not over the jobs themselves.
    """
    counts = job_counts_by_year(employees, jobs, year).select(
        "job_id", "job", F.col("job_employee_count").alias("hires"))
    levels = counts.groupBy("hires").agg(F.count(F.lit(1)).alias("jobs_at_level"))
    ahead = Window.orderBy(F.desc("hires")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select("hires", (F.coalesce(F.sum("jobs_at_level").over(ahead), F.lit(0)) + 1)
                          .cast("int").alias("rank"))
    return (counts.join(ranks, "hires").where(F.col("rank") <= k)
            .select("job_id", "job", "hires", "rank").orderBy("rank", "job_id"))


# ---------------------------------------------------------------- raw-key profiles

def hires_by_key_year(employees: DataFrame, key: str) -> DataFrame:
    """Every employees row counted by the raw key and hire year; nulls are groups."""
    return (employees.groupBy(F.col(key).cast("int").alias(key), F.year("datetime").alias("year"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.asc_nulls_last(key), F.asc_nulls_last("year")))


def orphan_keys(employees: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Key-year counts whose key is null or matches no dimension id.

    The anti-join runs on the pre-aggregated counts, not on the fact rows.
    """
    counts = (employees.groupBy(F.col(key).cast("int").alias(key), F.year("datetime").alias("year"))
              .agg(F.count(F.lit(1)).alias("count")))
    ids = bounded_broadcast(dimension.select(F.col("id").alias("dim_id")))
    return counts.join(ids, counts[key] == ids["dim_id"], "left_anti")


def first_and_last_hire_per_department(employees: DataFrame) -> DataFrame:
    return employees.groupBy(F.col("department_id").cast("int").alias("department_id")).agg(
        F.count(F.lit(1)).alias("hires"),
        F.min("datetime").alias("first_hire"),
        F.max("datetime").alias("last_hire"),
        F.count_if(F.col("datetime").isNull()).alias("timeless"))


def hires_by_month(employees: DataFrame) -> DataFrame:
    return (employees.where(F.col("datetime").isNotNull())
            .groupBy(F.year("datetime").alias("year"), F.month("datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("hires")))


def _matched_department_hires(employees: DataFrame, departments: DataFrame) -> DataFrame:
    ids = bounded_broadcast(departments.select(F.col("id").alias("department_key")))
    return (employees.where(F.col("datetime").isNotNull())
            .join(ids, F.col("department_id") == F.col("department_key"), "left_semi"))


def year_over_year_department_growth(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires per department and year against the previous calendar year (equi-join on year - 1)."""
    counts = (_matched_department_hires(employees, departments)
              .groupBy(F.col("department_id").cast("int").alias("department_id"),
                       F.year("datetime").alias("year"))
              .agg(F.count(F.lit(1)).alias("hires")))
    previous = counts.select("department_id", (F.col("year") + 1).alias("year"),
                             F.col("hires").alias("prev_hires"))
    joined = counts.join(previous, ["department_id", "year"], "left")
    prev = F.coalesce(F.col("prev_hires"), F.lit(0)).cast("bigint")
    return joined.select(
        "department_id", "year", "hires", prev.alias("prev_hires"),
        F.when(prev != 0, (F.col("hires") - prev) / prev).alias("growth"))


def cumulative_hires_by_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Monthly hires and their running total; the window holds one row per month of a department."""
    monthly = (_matched_department_hires(employees, departments)
               .groupBy(F.col("department_id").cast("int").alias("department_id"),
                        F.year("datetime").alias("year"), F.month("datetime").alias("month"))
               .agg(F.count(F.lit(1)).alias("hires")))
    w = (Window.partitionBy("department_id").orderBy("year", "month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_hires", F.sum("hires").over(w).cast("bigint"))


def hiring_spikes(employees: DataFrame, departments: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Department-days whose hires exceed the department's mean daily hires + 3 population sd."""
    daily = (_matched_department_hires(employees, departments)
             .groupBy(F.col("department_id").cast("int").alias("department_id"),
                      F.to_date("datetime").alias("day"))
             .agg(F.count(F.lit(1)).alias("hires")))
    usual = daily.groupBy("department_id").agg(
        F.avg(F.col("hires").cast("double")).alias("mean"),
        F.stddev_pop(F.col("hires").cast("double")).alias("sd"))
    return (daily.join(usual, "department_id")
            .where(F.col("hires") > F.col("mean") + F.lit(sigmas) * F.col("sd"))
            .select("department_id", "day", "hires", "mean", "sd"))


def hires_rollup_department_job(employees: DataFrame, departments: DataFrame, jobs: DataFrame,
                                year: int = 2021) -> DataFrame:
    """Pair counts with department subtotals and a grand total (ROLLUP over names)."""
    counts = quarterly_counts_by_ids(hires_in_year(employees, year))
    named = (counts
             .join(_departments(departments), F.col("department_id") == F.col("department_key"))
             .join(_jobs(jobs), F.col("job_id") == F.col("job_key"))
             .select("department", "job",
                     sum(F.col(c) for c in QUARTER_COLUMNS).alias("n")))
    rolled = named.rollup("department", "job").agg(
        F.sum("n").cast("bigint").alias("hires"), F.grouping_id().alias("g")).where("g < 3")
    level = F.when(F.col("g") == 0, "pair").otherwise("department")
    # An aggregate of its own, so that a year without hires has a total too.
    total = named.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("hires"))
    nothing = F.lit(None).cast("string")
    return rolled.select(level.alias("level"), "department", "job", "hires").union(
        total.select(F.lit("all"), nothing, nothing, "hires"))


def department_job_turnover(employees: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires per department and job name in each calendar quarter against the quarter before.

    A pair's history runs from its first to its last quarter with hires, quiet
    quarters counting as 0, and its first quarter compares with 0. Hires are
    counted per raw (department_id, job_id, quarter) first; each pair then
    gathers a map from quarter to hires, whose size is bounded by the number of
    quarters and not by the hires, and the quarters of its span are read off it.
    """
    t = F.year("datetime") * 4 + F.quarter("datetime") - 1
    counts = (employees
              .where(F.col("datetime").isNotNull() & F.col("department_id").isNotNull()
                     & F.col("job_id").isNotNull())
              .groupBy("department_id", "job_id", t.alias("t"))
              .agg(F.count(F.lit(1)).alias("n")))
    named = (counts
             .join(_departments(departments), F.col("department_id") == F.col("department_key"))
             .join(_jobs(jobs), F.col("job_id") == F.col("job_key"))
             .groupBy("department", "job", "t")
             .agg(F.sum("n").cast("bigint").alias("hires")))
    pairs = named.groupBy("department", "job").agg(
        F.min("t").alias("t0"), F.max("t").alias("t1"),
        F.map_from_entries(F.collect_list(F.struct("t", "hires"))).alias("by_quarter"))
    quarters = pairs.select("department", "job", "by_quarter",
                            F.explode(F.sequence("t0", "t1")).alias("t"))
    hires = F.coalesce(F.col("by_quarter")[F.col("t")], F.lit(0)).cast("bigint")
    prev = F.coalesce(F.col("by_quarter")[F.col("t") - 1], F.lit(0)).cast("bigint")
    return quarters.select(
        "department", "job",
        F.floor(F.col("t") / 4).cast("int").alias("year"),
        (F.col("t") % 4 + 1).cast("int").alias("quarter"),
        hires.alias("hires"), prev.alias("prev_hires"), (hires - prev).alias("change"))


def forecast_quarterly_hires(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Next quarter's hires per department from a least-squares line over its quarterly history.

    Quarters are numbered ``t = 4 * year + quarter - 1``; a department's history
    runs from its first quarter with hires to the last quarter of the whole table,
    quiet quarters counting as 0. The fit needs only per-department sums.
    """
    quarterly = (_matched_department_hires(employees, departments)
                 .groupBy(F.col("department_id").cast("int").alias("department_id"),
                          (F.year("datetime") * 4 + F.quarter("datetime") - 1).alias("t"))
                 .agg(F.count(F.lit(1)).cast("double").alias("y")))
    last = quarterly.agg(F.max("t")).scalar()
    quarterly = quarterly.withColumn("t1", last)
    stats = quarterly.groupBy("department_id", "t1").agg(
        F.min("t").alias("t0"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.when(F.col("t") == F.col("t1"), F.col("y")).otherwise(0.0)).alias("last_hires"))
    # sums over the full range t0..t1 with zeros for quiet quarters, in u = t - t0
    n = F.col("t1") - F.col("t0") + 1
    su = n * (n - 1) / 2
    suu = (n - 1) * n * (2 * n - 1) / 6
    suy = F.col("sty") - F.col("t0") * F.col("sy")
    slope = F.when(n > 1, (n * suy - su * F.col("sy")) / (n * suu - su * su)).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * su) / n
    forecast = F.greatest(intercept + slope * n, F.lit(0.0))
    next_t = F.col("t1") + 1
    names = departments.select(F.col("id").alias("department_id"), "department")
    return (stats.select("department_id", "t1", "last_hires", slope.alias("trend_per_quarter"),
                         forecast.alias("forecast_hires"), next_t.alias("next_t"), n.alias("quarters"))
            .join(bounded_broadcast(names), "department_id")
            .select("department_id", "department",
                    (F.col("t1") / 4).cast("int").alias("last_year"),
                    (F.col("t1") % 4 + 1).cast("int").alias("last_quarter"),
                    F.col("last_hires").cast("bigint").alias("last_quarter_hires"),
                    (F.col("next_t") / 4).cast("int").alias("forecast_year"),
                    (F.col("next_t") % 4 + 1).cast("int").alias("forecast_quarter"),
                    F.col("quarters").cast("int").alias("quarters_observed"),
                    "trend_per_quarter", "forecast_hires"))
