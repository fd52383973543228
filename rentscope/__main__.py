"""Command line: run one job or report over a delivery folder.

    python -m rentscope list
    python -m rentscope run rental_etl s3://bucket/scrape-2026-06-29
    python -m rentscope run neighborhood_performance /data/scrape --show 20
    python -m rentscope run host_portfolio /data/scrape --out /data/reports/host_portfolio
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from rentscope.plans import (advanced, calendar, competition, core, forecast, market, quality, refresh, star, streams,
                             words)
from rentscope.session import build_session

MODULES = (core, star, market, calendar, quality, advanced, streams, competition, refresh, forecast, words)


def query_functions() -> dict:
    """Every query function of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            takes_delivery = list(sig.parameters)[:2] == ["spark", "data_dir"]
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_delivery \
                    and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rentscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here (replacing earlier output)")
    run.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = parser.parse_args(argv)
    queries = query_functions()
    if args.command == "list":
        for name in sorted(queries):
            print(name)
        return
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'python -m rentscope list'")
    spark = build_session(f"rentscope-{args.query}")
    df = queries[args.query](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(f"{args.query}: {df.count()} rows")


if __name__ == "__main__":
    main()
