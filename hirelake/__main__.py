"""Run a hiring job from the command line.

    python -m hirelake list
    python -m hirelake run hires_by_quarter /data/hiring --year 2021 --show 20
    python -m hirelake run departments_above_mean /data/hiring --csv /out/above_mean

Jobs are the functions of ``hirelake.plans``; extra ``--name value`` options
are passed to the job as keyword arguments (integers are converted).
"""

from __future__ import annotations

import argparse
import inspect

from hirelake.plans import ingest, migration, profiles, reports, snapshots

MODULES = (reports, ingest, migration, snapshots, profiles)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hirelake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--checkpoint-dir", help="shared folder for job state (required on a cluster)")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--csv", help="also write the result as CSV with a header to this folder")
    args, extra = parser.parse_known_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(f"{name:40s} {(available[name].__doc__ or '').strip().splitlines()[0] if available[name].__doc__ else ''}")
        return

    kwargs = {}
    for key, value in zip(extra[::2], extra[1::2]):
        kwargs[key.lstrip("-").replace("-", "_")] = int(value) if value.lstrip("-").isdigit() else value

    from hirelake.session import build_session
    from hirelake.sources.csv_files import write_csv

    spark = build_session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = available[args.job](spark, args.data_dir, **kwargs)
    if args.csv:
        write_csv(result, args.csv)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
