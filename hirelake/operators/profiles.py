"""Data-quality profiles of the hiring tables, name checks and approximate summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import job_family, normalized_name, valid_name
from hirelake.functions.times import in_year
from hirelake.operators.joins import bounded_broadcast
from hirelake.operators.reports import QUARTER_COLUMNS


def duplicate_job_titles(jobs: DataFrame) -> DataFrame:
    """Titles (byte for byte) held by two or more job ids, with those ids ascending."""
    return (jobs.where(F.col("job").isNotNull())
            .groupBy("job").agg(F.sort_array(F.collect_list(F.col("id").cast("int"))).alias("job_ids"),
                                F.count(F.lit(1)).alias("id_count"))
            .where("id_count >= 2"))


def _collisions(dim: DataFrame, table: str, name_col: str) -> DataFrame:
    named = dim.where(F.col(name_col).isNotNull()).select(
        F.col("id").cast("int").alias("id"), F.col(name_col).alias("name"),
        normalized_name(F.col(name_col)).alias("normalized"))
    return (named.groupBy("normalized")
            .agg(F.sort_array(F.collect_set("name")).alias("names"),
                 F.sort_array(F.collect_set("id")).alias("ids"))
            .where(F.size("names") >= 2)
            .select(F.lit(table).alias("table_name"), "normalized", "names", "ids"))


def dimension_name_collisions(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Names stored under several spellings that agree up to case, spacing and Unicode form."""
    return _collisions(departments, "departments", "department").unionByName(
        _collisions(jobs, "jobs", "job"))


def job_title_families(jobs: DataFrame, employees: DataFrame, year: int = 2021) -> DataFrame:
    """Job families (normalised title without one level and one seniority word) with the year's hires."""
    families = (jobs.where(F.col("job").isNotNull())
                .select(F.col("id").cast("int").alias("job_id"),
                        job_family(normalized_name(F.col("job"))).alias("family")))
    hires = (employees.where(in_year("datetime", year) & F.col("job_id").isNotNull())
             .groupBy(F.col("job_id").cast("int").alias("job_id")).agg(F.count(F.lit(1)).alias("n")))
    return (families.join(hires, "job_id", "left")
            .groupBy("family")
            .agg(F.sort_array(F.collect_list("job_id")).alias("job_ids"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("hires")))


def invalid_employee_names(employees: DataFrame) -> DataFrame:
    return employees.where(~valid_name("name")).select(F.col("id").cast("bigint").alias("id"), "name")


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """rows, nulls and distinct non-null values of every column of every table.

    One aggregation per table; the exact distinct counts of several columns are
    planned by Spark as a single expand-and-aggregate, shuffled by value.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(cols):
            aggs += [F.count(F.col(c)).alias(f"n{i}"), F.count_distinct(F.col(c)).alias(f"d{i}")]
        stats = df.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                  (F.col("rows") - F.col(f"n{i}")).alias("nulls"),
                                  F.col(f"d{i}").alias("distinct_values"))
                         for i, c in enumerate(cols)])
        parts.append(stats.select(F.lit(name).alias("table_name"), "rows", F.explode(rows).alias("c"))
                     .select("table_name", "c.column_name", "rows", "c.nulls", "c.distinct_values"))
    return reduce(DataFrame.unionByName, parts)


def employee_quality_summary(employees: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row of counts: rows, missing values, invalid names and orphan keys."""
    d = bounded_broadcast(departments.select(F.col("id").alias("d_id")).distinct())
    j = bounded_broadcast(jobs.select(F.col("id").alias("j_id")).distinct())
    e = (employees.join(d, F.col("department_id") == F.col("d_id"), "left")
         .join(j, F.col("job_id") == F.col("j_id"), "left"))
    name = F.col("name")
    return e.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(name.isNull()).alias("null_names"),
        F.count_if(name.isNotNull() & ~valid_name(name)).alias("invalid_names"),
        F.count_if(F.col("datetime").isNull()).alias("null_datetimes"),
        F.count_if(F.col("department_id").isNull()).alias("null_department_ids"),
        F.count_if(F.col("department_id").isNotNull() & F.col("d_id").isNull()).alias("orphan_department_ids"),
        F.count_if(F.col("job_id").isNull()).alias("null_job_ids"),
        F.count_if(F.col("job_id").isNotNull() & F.col("j_id").isNull()).alias("orphan_job_ids"))


# ---------------------------------------------------------------- approximate summaries

# HyperLogLog++ relative standard deviation: 1%, so a 5% error is five deviations.
DISTINCT_RSD = 0.01
# Groups whose estimate is below this are recounted exactly (the sketch is
# least reliable for small sets, and an exact recount of a small group is cheap).
EXACT_BELOW = 1000


def approx_distinct_names_per_department(employees: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per raw department id; small groups exact."""
    key = F.col("department_id").cast("int").alias("department_id")
    est = employees.groupBy(key).agg(F.approx_count_distinct("name", DISTINCT_RSD).alias("estimate"))
    small = est.where(F.col("estimate") < EXACT_BELOW).select(F.col("department_id").alias("small_id"))
    exact = (employees.join(small, F.col("department_id").eqNullSafe(F.col("small_id")), "left_semi")
             .groupBy(key).agg(F.count_distinct("name").alias("exact")))
    joined = est.join(exact, est["department_id"].eqNullSafe(exact["department_id"]), "left")
    return joined.select(est["department_id"],
                         F.coalesce(F.col("exact"), F.col("estimate")).cast("double").alias("estimated_names"))


# percentile_approx accuracy: rank error at most n / accuracy, here 0.0001 * n.
QUANTILE_ACCURACY = 10_000


def approx_quarter_quartiles(report: DataFrame) -> DataFrame:
    """Approximate quartiles of each quarter column (values taken from the column)."""
    aggs = [F.struct(F.lit(c).alias("column"), F.count(c).alias("n"),
                     F.percentile_approx(c, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q")).alias(f"s{i}")
            for i, c in enumerate(QUARTER_COLUMNS)]
    rows = report.agg(*aggs).select(F.explode(F.array(*[F.col(f"s{i}") for i in range(4)])).alias("s"))
    return rows.select(F.col("s.column").alias("column"), F.col("s.n").alias("n"),
                       *[F.get(F.col("s.q"), i).cast("bigint").alias(p) for i, p in
                         enumerate(("p25", "p50", "p75"))])


def approx_top_jobs(employees: DataFrame, share: float = 0.01) -> DataFrame:
    """Job ids holding at least ``share`` of all hires with a job id.

    Counting per job id is a map-side combined aggregation whose shuffle is one
    row per task and job id, so the counts are exact at no extra cost; exact
    counts satisfy any error bound on the estimates. The total is a scalar
    subquery over those counts.
    """
    counts = (employees.where(F.col("job_id").isNotNull())
              .groupBy(F.col("job_id").cast("int").alias("job_id"))
              .agg(F.count(F.lit(1)).alias("hires")))
    total = counts.agg(F.sum("hires")).scalar()
    return (counts.where(F.col("hires") >= F.lit(share) * total)
            .select("job_id", F.col("hires").cast("double").alias("estimated_hires")))
