"""Record validation for insert requests, driven by the table specifications.

Fields are checked in declared order, presence first and then value, and the
first failure is the record's error, all as one CASE expression per record
evaluated inside whole-stage code generation. Each field's value, JSON type,
text and number are extracted from the record once (``RecordFields``), and the
rules read those columns. The same pass types the values of valid records and
flags values that their column cannot store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.integers import in_int_range
from hirelake.functions.json_values import RecordFields
from hirelake.functions.text import valid_name
from hirelake.functions.times import INGEST_DATETIME_SHAPE, parse_wallclock
from hirelake.specs import (BAD_DATETIME, BAD_NAME, BAD_TYPE, MISSING_FIELD, SPECS, TEXT_MAX,
                            Column as SpecColumn, TableSpec)


def record_fields(specs: list[TableSpec], record: Column | None = None) -> RecordFields:
    names = [c.name for s in specs for c in s.columns]
    return RecordFields(F.col("element") if record is None else record, names, F.col("element_text"))


def _value_check(col: SpecColumn, f: RecordFields) -> tuple[Column, str]:
    if col.check == "int":
        return f.is_integer(col.name), BAD_TYPE
    if col.check == "text":
        return f.is_string(col.name), BAD_TYPE
    if col.check == "name":
        return f.is_string(col.name) & valid_name(f.text(col.name)), BAD_NAME
    if col.check == "datetime":
        parsed = parse_wallclock(f.text(col.name), INGEST_DATETIME_SHAPE)
        return f.is_string(col.name) & parsed.isNotNull(), BAD_DATETIME
    raise ValueError(col.check)


def first_failure(spec: TableSpec, f: RecordFields) -> tuple[Column, list[str], list[str]]:
    """Index (1-based) of the first failing check, null for a valid record, with
    the message and the field name of every check in order."""
    index, messages, fields = None, [], []
    for col in spec.columns:
        ok, message = _value_check(col, f)
        for cond, msg in ((~f.present(col.name), MISSING_FIELD), (~ok, message)):
            messages.append(msg)
            fields.append(col.name)
            n = F.lit(len(messages))
            index = F.when(cond, n) if index is None else index.when(cond, n)
    return index, messages, fields


def first_error(spec: TableSpec, f: RecordFields) -> tuple[Column, Column]:
    """(error, field) of the first failing check, both null for a valid record."""
    index, messages, fields = first_failure(spec, f)
    return (F.element_at(F.array(*[F.lit(m) for m in messages]), index),
            F.element_at(F.array(*[F.lit(x) for x in fields]), index))


def typed_value(col: SpecColumn, f: RecordFields) -> Column:
    """The value as its table column stores it (valid records only); integers
    stay DECIMAL(38,0) until they are known to fit."""
    if col.check == "int":
        return f.number(col.name)
    if col.check == "datetime":
        return parse_wallclock(f.text(col.name), INGEST_DATETIME_SHAPE)
    return f.text(col.name)


def violations(spec: TableSpec, f: RecordFields) -> Column:
    """ARRAY of the fields whose value the column cannot store: booleans or
    integers outside 32 bits, text over 255 characters (in code points)."""
    flags = []
    for col in spec.columns:
        if col.check == "int":
            bad = f.is_boolean(col.name) | ~F.coalesce(in_int_range(f.number(col.name)), F.lit(False))
        elif col.check in ("text", "name"):
            bad = F.coalesce(F.length(f.text(col.name)) > TEXT_MAX, F.lit(False))
        else:
            continue
        flags.append(F.when(bad, F.lit(col.name)))
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def _by_table(specs: list[TableSpec], build) -> Column:
    """CASE table_name WHEN <spec> THEN build(spec) ... END."""
    expr = None
    for s in specs:
        cond = F.col("table_name") == s.name
        expr = F.when(cond, build(s)) if expr is None else expr.when(cond, build(s))
    return expr


def failed_check(specs: list[TableSpec], f: RecordFields) -> Column:
    """Index of the record's first failing check by the rules of its request's table."""
    return _by_table(specs, lambda s: first_failure(s, f)[0])


def check_columns(specs: list[TableSpec], f: RecordFields, typed: bool = False,
                  failed: Column | None = None) -> list[Column]:
    """error, field, record, id_value, violations (and typed ``v_<name>`` values).

    The first failing check is found once per record (an index, or ``failed`` where
    it is known); the error message and the field name are looked up from it.
    """
    failures = {s.name: first_failure(s, f) for s in specs}
    index = failed_check(specs, f) if failed is None else failed
    messages = _by_table(specs, lambda s: F.array(*[F.lit(m) for m in failures[s.name][1]]))
    names = _by_table(specs, lambda s: F.array(*[F.lit(x) for x in failures[s.name][2]]))
    cols = [
        F.element_at(messages, index).alias("error"),
        F.element_at(names, index).alias("field"),
        F.coalesce(f.record_text, F.to_json(f.record)).alias("record"),
        _by_table(specs, lambda s: f.number(s.key)).alias("id_value"),
        _by_table(specs, lambda s: violations(s, f)).alias("violations"),
    ]
    if typed:
        names = list(dict.fromkeys(c.name for s in specs for c in s.columns))
        for n in names:
            owners = [s for s in specs if n in s.column_names]
            cols.append(_by_table(owners, lambda s, n=n: typed_value(
                next(c for c in s.columns if c.name == n), f)).alias(f"v_{n}"))
    return cols


def validate_any(elements: DataFrame, specs: list[TableSpec] | None = None) -> DataFrame:
    """Validate the object elements of all tables' requests in one pass, each
    record by the rules of its request's table.

    Returns request_id, table_name, pos, error, field, record (JSON text),
    id_value (DECIMAL(38,0)) and violations.
    """
    specs = specs or list(SPECS.values())
    f = record_fields(specs)
    objects = (elements.where(F.col("is_object") & F.col("table_name").isin([s.name for s in specs]))
               .select("*", *f.columns()))
    # Exploded, the failing check is a value of its own: a filter on errors reads it
    # instead of checking each record, and taking out its fields, a second time.
    checked = objects.select("*", F.explode(F.array(failed_check(specs, f))).alias("failed_check"))
    extra = [c for c in ("received_at",) if c in elements.columns]
    return checked.select("request_id", "table_name", "pos", *extra,
                          *check_columns(specs, f, failed=F.col("failed_check")))


def validate_elements(elements: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate the object elements of requests for one table."""
    return validate_any(elements, [spec])


def validate_all(elements: DataFrame, specs: list[TableSpec] | None = None) -> DataFrame:
    """Validation of every table's requests, each by its own table's rules."""
    return validate_any(elements, specs)


def column_violations(validated: DataFrame) -> DataFrame:
    """One row per (request, position, field) of a valid record that cannot be stored."""
    return (validated.where(F.col("error").isNull())
            .select("request_id", "table_name", "pos", F.explode("violations").alias("field")))


def key_conflicts(validated: DataFrame, table: DataFrame) -> DataFrame:
    """Valid records whose id repeats inside the request, or already is an id of ``table``.

    ``validated`` should be materialised (it is read three times). The table's
    ids are semi-joined with the claimed ids; adaptive execution broadcasts
    the claimed side when its measured size is small, so the table is then
    scanned without a shuffle.
    """
    valid = (validated.where(F.col("error").isNull() & F.col("id_value").isNotNull())
             .select("request_id", "id_value"))
    repeated = (valid.groupBy("request_id", "id_value").agg(F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("request_id", "id_value", F.lit("repeated_in_request").alias("reason")))
    ids = table.select(F.col("id").cast("decimal(38,0)").alias("id_value"))
    hits = ids.join(valid.select("id_value").distinct(), "id_value", "left_semi").distinct()
    in_table = (valid.distinct().join(hits, "id_value", "left_semi")
                .select("request_id", "id_value", F.lit("in_table").alias("reason")))
    return (repeated.unionByName(in_table)
            .select("request_id", F.col("id_value").try_cast("bigint").alias("id"), "reason"))
