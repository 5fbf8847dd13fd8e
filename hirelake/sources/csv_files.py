"""CSV export of reports and reading them back.

Written with a header line; a value holding the separator or a quote is quoted
with inner quotes doubled, a null is an empty field and an empty string is
``""``, so nulls and empty names survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_QUOTING = {"quote": '"', "escape": '"', "header": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# No text is read as null but an empty field without quotes.
NO_TEXT = "\x01"


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_QUOTING, nullValue="", emptyValue='""').mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV files with a header line; without a schema, column types are inferred."""
    reader = spark.read.options(**CSV_QUOTING, multiLine=True, nullValue=NO_TEXT, emptyValue="")
    return (reader.schema(schema) if schema else reader.options(inferSchema=True)).csv(path)
