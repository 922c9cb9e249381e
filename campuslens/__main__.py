"""Command line: list the reports, or run one and write its result.

    python -m campuslens list
    python -m campuslens run class_size_transition_matrix /data/tables /out/matrix [--format csv]
"""

from __future__ import annotations

import argparse
import sys

from .reports import catalogue


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="campuslens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and write its result")
    run.add_argument("report")
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("out", help="output path (must not exist)")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    reports = catalogue()
    if args.command == "list":
        print("\n".join(sorted(reports)))
        return 0
    if args.report not in reports:
        parser.error(f"unknown report {args.report!r}; see 'python -m campuslens list'")
    from .session import build_session
    from .sources.sinks import write_delimited, write_table
    spark = build_session(master=args.master)
    result = reports[args.report](spark, args.data_dir)
    if args.format == "csv":
        write_delimited(result, args.out)
    else:
        write_table(result, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
