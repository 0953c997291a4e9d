"""Run one query over a lake folder and write its result.

    python -m cellscope <query> <lake folder> <output folder> [--format parquet|json|csv]
    python -m cellscope --list

or profile a folder of raw tab-separated dataset files, up to one catalog of all columns:

    python -m cellscope profile-files <raw folder> <output folder> [--encoding ISO-8859-1]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cellscope import lake
from cellscope.plans.catalog import profile_raw_files
from cellscope.session import build_session


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(lake, inspect.isfunction)
            if fn.__module__ == lake.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cellscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?")
    parser.add_argument("lake_folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--encoding", default="ISO-8859-1", help="encoding of raw files")
    parser.add_argument("--list", action="store_true", help="list the available queries")
    args = parser.parse_args(argv)
    if args.query == "profile-files" and args.lake_folder and args.output:
        profile_raw_files(build_session(), args.lake_folder, args.output, encoding=args.encoding)
        return 0
    queries = available()
    if args.list or not args.query:
        for name, fn in sorted(queries.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in queries or not args.lake_folder or not args.output:
        parser.error("give a known query, a lake folder and an output folder")
    spark = build_session()
    result = queries[args.query](spark, args.lake_folder)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
