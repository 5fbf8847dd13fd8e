"""Text rules: the two-word name rule, labels and Unicode-aware normalisation."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A full name: two runs of non-white-space joined by exactly one white-space
# character (Unicode white space plus U+001C..U+001F), then at most one final
# line feed.
NAME_PATTERN = r"(?U)\A[^\s\x1c-\x1f]+[\s\x1c-\x1f][^\s\x1c-\x1f]+\n?\z"


def valid_name(name: Column | str) -> Column:
    name = F.col(name) if isinstance(name, str) else name
    return F.coalesce(name.rlike(NAME_PATTERN), F.lit(False))


def label(left: Column | str, right: Column | str) -> Column:
    """``left-right``; null when either side is null (``concat`` semantics)."""
    left = F.col(left) if isinstance(left, str) else left
    right = F.col(right) if isinstance(right, str) else right
    return F.concat(left, F.lit("-"), right)


# Ship this module's Python helpers to the executors by value, so tasks do not
# depend on the package being installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normalize_one(value):
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).lower()


@F.pandas_udf(T.StringType())
def normalized_name(values: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, inner runs made one space, lower case.

    Spark has no Unicode normalisation function, so this runs as an Arrow-batched
    pandas UDF; it is applied to dimension names, never to the fact table.
    """
    return values.map(_normalize_one)


# Seniority words a job family ignores: one leading word, one final level.
FAMILY_LEADING_WORDS = ("senior", "lead")
FAMILY_FINAL_LEVELS = ("i", "ii", "iii", "iv")


def job_family(normalized: Column | str) -> Column:
    """Drop one final level word and one leading seniority word from a normalised title."""
    normalized = F.col(normalized) if isinstance(normalized, str) else normalized
    levels = "|".join(FAMILY_FINAL_LEVELS)
    leading = "|".join(FAMILY_LEADING_WORDS)
    without_level = F.regexp_replace(normalized, rf" ({levels})\z", "")
    return F.regexp_replace(without_level, rf"\A({leading}) ", "")
