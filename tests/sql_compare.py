"""Run reference SQL with DuckDB and put rows into a comparable order."""

TABLES = ["departments", "jobs", "employees", "employee_backups", "history_lines", "insert_requests",
          "request_processing"]


def duck(data_dir):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def sort_rows(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows),
                  key=lambda t: [(x is None, str(type(x)), str(x)) for x in t])
