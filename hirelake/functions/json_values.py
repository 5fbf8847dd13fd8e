"""Typing of JSON values held as VARIANT.

The ingest checks need the JSON type of a value without coercion: ``"1"`` is a
string, ``1.0`` is not an integer, ``true`` counts as an integer (as it does
for the handler's language), and JSON null is present but of no type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(record: Column, name: str) -> Column:
    """The VARIANT value of key ``name``; SQL null when the key is absent."""
    return F.try_variant_get(record, f'$["{name}"]', "variant")


def is_object(value: Column) -> Column:
    """Whether a VARIANT is a JSON object, without taking out more than one of its values."""
    return F.try_variant_get(value, "$", "struct<id:variant>").isNotNull()


def json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_integer_type(json_type_name: Column) -> Column:
    """Whether a VARIANT type name is that of a JSON integer (or boolean).

    A VARIANT keeps integers that fit 64 bits as BIGINT and wider ones as
    DECIMAL(p,0) with p >= 19; a decimal literal such as 1.0 becomes
    DECIMAL(p,0) with a small p and is not an integer.
    """
    precision = F.regexp_extract(json_type_name, r"\ADECIMAL\(([0-9]+),0\)\z", 1)
    return F.coalesce(json_type_name.isin("BIGINT", "BOOLEAN")
                      | ((precision != "") & (precision.try_cast("int") >= 19)), F.lit(False))


def string_value(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


class RecordFields:
    """Per-field columns extracted once from a record VARIANT.

    ``text`` is the record's JSON text where it holds numbers too long for a
    VARIANT, else null; whether such a number is an integer is read off its digits.

    ``columns()`` adds, for every field name, the value, its JSON type, its
    text (for strings) and its integer value (for integers and booleans);
    the checks then read these columns instead of navigating the VARIANT
    again for every rule.
    """

    def __init__(self, record: Column, names: list[str], text: Column):
        self.record = record
        self.record_text = text
        self.names = list(dict.fromkeys(names))

    def columns(self) -> list[Column]:
        cols = []
        for n in self.names:
            v = field(self.record, n)
            t = json_type(v)
            cols += [v.alias(f"f__{n}"), t.alias(f"t__{n}"),
                     F.when(t == "STRING", string_value(v)).alias(f"s__{n}"),
                     F.when(self.record_text.isNotNull() & ~t.isin("STRING", "BOOLEAN"),
                            F.from_json(self.record_text, "map<string,string>")[n].rlike(r"\A-?[0-9]+\z")).alias(f"i__{n}"),
                     F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("decimal(38,0)"))
                      .otherwise(F.try_variant_get(v, "$", "decimal(38,0)")).alias(f"n__{n}")]
        return cols

    def present(self, name: str) -> Column:
        return F.col(f"f__{name}").isNotNull()

    def type(self, name: str) -> Column:
        return F.col(f"t__{name}")

    def text(self, name: str) -> Column:
        return F.col(f"s__{name}")

    def number(self, name: str) -> Column:
        return F.col(f"n__{name}")

    def is_integer(self, name: str) -> Column:
        return F.coalesce(F.col(f"i__{name}"), is_integer_type(self.type(name)))

    def is_string(self, name: str) -> Column:
        return F.coalesce(self.type(name) == "STRING", F.lit(False))

    def is_boolean(self, name: str) -> Column:
        return F.coalesce(self.type(name) == "BOOLEAN", F.lit(False))
