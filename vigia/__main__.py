"""Command line: run a named job and write or show its result.

    python -m vigia list
    python -m vigia run budget_change_report --root /data/monitor [--out /data/out] [--param current=20261113T0605]
"""

from __future__ import annotations

import argparse

from vigia.catalog import JOBS, run
from vigia.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vigia")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    r = sub.add_parser("run", help="run a job")
    r.add_argument("job")
    r.add_argument("--root", required=True, help="folder of input Parquet tables")
    r.add_argument("--out", help="write the result here as Parquet instead of showing it")
    r.add_argument("--param", action="append", default=[], help="job parameter name=value")
    r.add_argument("--master", help="Spark master, e.g. local[8]")
    r.add_argument("--labels", action="store_true",
                   help="show report columns with their display labels and money in R$ form")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(master=args.master)
    params = dict(p.split("=", 1) for p in args.param)
    df = run(spark, args.job, args.root, **params)
    if args.labels:
        from vigia.operators.frames import display_table
        from vigia.plans import budget, commitments

        df = display_table(df, {**commitments.REPORT_LABELS, **budget.REPORT_LABELS})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
