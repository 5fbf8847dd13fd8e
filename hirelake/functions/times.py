"""Calendar helpers and strict wall-clock text parsers.

Every parser checks the text's shape with a regular expression before it casts,
so that only the intended forms are read; impossible dates (February 30, hour 24)
come back null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ingest: Y-M-DTh:m:sZ, T and Z in any case, four-digit year, other parts one or two digits,
# a one-digit day optionally after a space.
INGEST_DATETIME_SHAPE = r"(?i)\A[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}| [0-9])T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z\z"
# Migration: yyyy-MM-ddTHH:mm:ssZ or yyyy-MM-dd HH:mm:ss, two-digit fields.
HISTORY_DATETIME_SHAPE = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
                          r"(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z| [0-9]{2}:[0-9]{2}:[0-9]{2})\z")
# Backup snapshots: yyyy-MM-dd, T or space, HH:mm:ss, optional fraction of up to six digits.
SNAPSHOT_DATETIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_wallclock(text: Column | str, shape: str) -> Column:
    """Wall-clock TIMESTAMP_NTZ named by ``text`` if it has ``shape``, else null.

    A cast reads such text at once, after an upper-case T and without the Z and a
    one-digit day's space. Year 0 is refused.
    """
    text = F.col(text) if isinstance(text, str) else text
    plain = F.replace(F.rtrim(F.upper(text), F.lit("Z")), F.lit("- "), F.lit("-"))
    return F.when(text.rlike(shape) & ~text.startswith("0000"), plain.try_cast("timestamp_ntz"))


def year_start(year: int) -> Column:
    return F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def in_year(ts: Column | str, year: int) -> Column:
    """Half-open range on the timestamp so Parquet row groups can be skipped."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= year_start(year)) & (ts < year_start(year + 1))


def quarter_counts(ts: Column | str, prefix: str = "q", suffix: str = "_employee_count") -> list[Column]:
    """Four zero-filled per-quarter counts for a grouped aggregation."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [F.count_if(F.quarter(ts) == q).alias(f"{prefix}{q}{suffix}") for q in (1, 2, 3, 4)]
