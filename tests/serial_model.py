"""A plain-Python model of the ingest rules, one request at a time.

It decodes bodies with the standard json module, checks records field by
field, and applies requests serially in request_id order against sets of
ids, the way a single-threaded handler with a database would. The Spark jobs
must agree with it.
"""

import datetime
import json
import re

MISSING = "Missing field or fields incorrect"
MESSAGES = {"int": "Problem with data type", "text": "Problem with data type",
            "name": "Missing surname or name", "datetime": "Problem with datetime ISO format"}
FIELDS = {
    "employees": [("id", "int"), ("name", "name"), ("datetime", "datetime"),
                  ("department_id", "int"), ("job_id", "int")],
    "departments": [("id", "int"), ("department", "text")],
    "jobs": [("id", "int"), ("job", "text")],
}
NAME = re.compile(r"^\S+\s\S+$")
WHEN = re.compile(r"[0-9]{4}-[0-9]{1,2}-(?:[0-9]{1,2}| [0-9])T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z", re.IGNORECASE)


def _no_constants(name):
    raise ValueError(name)


def decode(body):
    """List of elements, or None for a missing or non-JSON body."""
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_constant=_no_constants)
    except ValueError:
        return None
    return doc if isinstance(doc, list) else [doc]


def wallclock(text):
    if not isinstance(text, str) or not WHEN.fullmatch(text):
        return None
    y, mo, d, h, mi, s = (int(x) for x in re.findall(r"[0-9]+", text))
    try:
        return datetime.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def first_error(record, table):
    for name, kind in FIELDS[table]:
        if name not in record:
            return name, MISSING
        v = record[name]
        if kind == "int":
            ok = isinstance(v, int)
        elif kind == "text":
            ok = isinstance(v, str)
        elif kind == "name":
            ok = isinstance(v, str) and NAME.match(v) is not None
        else:
            ok = wallclock(v) is not None
        if not ok:
            return name, MESSAGES[kind]
    return None, None


def unstorable(record, table):
    for name, kind in FIELDS[table]:
        v = record[name]
        if kind == "int" and (isinstance(v, bool) or not -2**31 <= v <= 2**31 - 1):
            return True
        if kind in ("text", "name") and len(v) > 255:
            return True
    return False


def run(requests, table_ids):
    """requests: iterable of (request_id, table_name, body); table_ids: name -> set of ids.

    Returns (records, outcomes, inserted): records maps (request_id, pos) to
    (field, error, element) for object elements; outcomes maps request_id to
    (status, accepted, inserted, rejected, skipped); inserted maps table to rows.
    """
    ids = {t: set(v) for t, v in table_ids.items()}
    records, outcomes, inserted = {}, {}, {t: [] for t in FIELDS}
    seen = set()
    for rid, table, body in sorted(requests, key=lambda r: r[0]):
        if rid in seen:
            continue
        seen.add(rid)
        elements = decode(body)
        if elements is None:
            outcomes[rid] = (400, None, 0, 0, 0)
            continue
        valid, rejected, skipped = [], 0, 0
        for pos, e in enumerate(elements):
            if not isinstance(e, dict):
                skipped += 1
                continue
            f, err = first_error(e, table)
            records[(rid, pos)] = (f, err, e)
            if err:
                rejected += 1
            else:
                valid.append(e)
        keys = [int(r["id"]) for r in valid]
        failed = (any(unstorable(r, table) for r in valid) or len(set(keys)) != len(keys)
                  or any(k in ids[table] for k in keys))
        if failed:
            outcomes[rid] = (400, False, 0, rejected, skipped)
        else:
            ids[table].update(keys)
            inserted[table].extend(valid)
            outcomes[rid] = (200, True, len(valid), rejected, skipped)
    return records, outcomes, inserted
