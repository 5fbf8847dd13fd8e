"""JSON text cut into its parts without changing them.

Parsers turn numbers into their own types, which drops digits of long ones. Here a value
keeps the text it was sent as.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's Python helpers to the executors by value, so tasks do not
# depend on the package being installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _after_space(text: str, at: int) -> int:
    return re.compile(r"[ \t\n\r]*").match(text, at).end()


def parts(text: str) -> list[str]:
    """The texts of an array's elements, or of an object's keys and values in turn."""
    decode = json.JSONDecoder(parse_int=str, parse_float=str, strict=False).raw_decode
    found, at = [], _after_space(text, _after_space(text, 0) + 1)
    while text[at] not in "]}":
        end = decode(text, at)[1]
        found.append(text[at:end])
        at = _after_space(text, end)
        if text[at] in ",:":
            at = _after_space(text, at + 1)
    return found


_SPACE = r"[ \t\n\r]*+"
_STRING_REST = r'(?:[^"\\]|\\.)*+"'          # of a string after its opening quote
_NESTED = f'"{_STRING_REST}'
for _ in range(30):                          # an object or array of up to 30 levels, with all that it holds
    _NESTED = rf'[\[{{](?:[^\[\]{{}}"]++|"{_STRING_REST}|{_NESTED})*+[\]}}]'


def element_texts(arrays: Column) -> Column:
    """Each element of a valid JSON array as its own text, as it was written. In arrays
    nested too deep for a pattern only objects have one, with all digits but respaced."""
    inside = F.regexp_replace(arrays, rf"\A{_SPACE}\[", "")
    cut = F.regexp_extract_all(inside, F.lit(rf'{_NESTED}|"{_STRING_REST}|[^\[\]{{}}", \t\n\r]++'), F.lit(0))
    return F.when(arrays.rlike(rf"\A{_SPACE}{_NESTED}{_SPACE}\z"), cut).otherwise(_parsed_objects(arrays))


def _parsed_objects(arrays: Column) -> Column:
    """Spark's parser keeps strings as they are, but not numbers. So each string gets an
    ``s`` in front, each number becomes a string that begins with ``n``, and both are undone
    in the elements."""
    strings = F.regexp_replace(arrays, F.lit(f'"({_STRING_REST})'), F.lit('"s$1'))
    # JSON has no raw control characters, so these two stand only around numbers.
    numbers = F.regexp_replace(strings, F.lit(f'("{_STRING_REST})|(-?[0-9][-+.0-9eE]*+)'), F.lit("$1\x01$2\x02"))
    for marks, text in (("\x01\x02", ""), ("\x01", '"n'), ("\x02", '"')):
        numbers = F.replace(numbers, F.lit(marks), F.lit(text))
    undone = lambda e: F.regexp_replace(e, F.lit(f'"n([^"]*+)"|(")s({_STRING_REST})'), F.lit("$1$2$3"))
    return F.transform(F.from_json(numbers, "array<string>"), lambda e: F.when(e.startswith("{"), undone(e)))


def _with_error(record: str, error: str) -> str:
    keys_and_values = parts(record)
    members = dict(zip((json.loads(k, strict=False) for k in keys_and_values[::2]), keys_and_values[1::2]))
    members["error"] = json.dumps(error)
    return "{" + ",".join(f"{json.dumps(k)}:{v}" for k, v in members.items()) + "}"


@F.pandas_udf(T.StringType())
def with_error(records: pd.Series, errors: pd.Series) -> pd.Series:
    """A JSON object with ``error`` set, in place of any such key it has. Of a repeated
    key the last value stays, and every value stays as it was written."""
    return pd.Series([_with_error(r, e) for r, e in zip(records, errors)], dtype=object)
