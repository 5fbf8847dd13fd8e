"""Table specifications: typed columns, key, and the ordered ingest checks.

One specification drives every job of a table (migration, ingest, backup,
restore), so the three tables share one implementation of each job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Messages of the ingest checks, as clients of the insert endpoint see them.
MISSING_FIELD = "Missing field or fields incorrect"
BAD_NAME = "Missing surname or name"
BAD_DATETIME = "Problem with datetime ISO format"
BAD_TYPE = "Problem with data type"

# Request outcome messages.
INVALID_REQUEST = "Invalid request format"
INSERT_FAILED = "Error while inserting valid format transactions"
BATCH_OK = "Batch processed successfully"

# Storage limits of the typed columns.
INT_MIN = -2147483648
INT_MAX = 2147483647
TEXT_MAX = 255


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    # how the ingest check reads the JSON value: "int", "text", "name", "datetime"
    check: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str = "id"
    extra: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.name != self.key)
                             for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def int_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.check == "int"]

    @property
    def text_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.check in ("text", "name")]

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.dtype.simpleString()}" for c in self.columns)


DEPARTMENTS = TableSpec("departments", (
    Column("id", T.IntegerType(), "int"),
    Column("department", T.StringType(), "text"),
))

JOBS = TableSpec("jobs", (
    Column("id", T.IntegerType(), "int"),
    Column("job", T.StringType(), "text"),
))

# The database keeps employee ids as 32-bit integers; the tables handed to the
# reports carry them as BIGINT, so the employees table is typed that way here.
EMPLOYEES = TableSpec("employees", (
    Column("id", T.LongType(), "int"),
    Column("name", T.StringType(), "name"),
    Column("datetime", T.TimestampNTZType(), "datetime"),
    Column("department_id", T.IntegerType(), "int"),
    Column("job_id", T.IntegerType(), "int"),
))

SPECS = {s.name: s for s in (DEPARTMENTS, JOBS, EMPLOYEES)}


def spec_for(table_name: str) -> TableSpec:
    try:
        return SPECS[table_name]
    except KeyError:
        raise ValueError(f"unknown table {table_name!r}; expected one of {sorted(SPECS)}")
