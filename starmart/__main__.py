"""Run one named job from the command line.

    python -m starmart JOB SOURCE_DIR [--show N] [--out PATH] [--warehouse PATH]

SOURCE_DIR holds the source extracts and change feeds as ``<table>.parquet``.
The result is shown (first N rows) or written as Parquet to PATH.  A job that
keeps a lasting warehouse finds it at the folder given as --warehouse.
"""

from __future__ import annotations

import argparse
import inspect

from starmart.jobs import changes, checks, dimensions, facts, feeds, lasting, reports, sources, streams
from starmart.jobs import warehouse
from starmart.session import build_session

MODULES = (dimensions, facts, reports, checks, changes, warehouse, lasting, feeds, sources, streams)


def jobs() -> dict:
    """Every public job function of the form f(spark, source_dir, ...)."""
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__
                    and not name.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]):
                out[name] = fn
    return out


def main() -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m starmart")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", help="by default the one of spark-submit")
    parser.add_argument("--warehouse", help="folder of the lasting warehouse")
    args = parser.parse_args()
    options = {}
    if args.warehouse:
        if "root" not in inspect.signature(known[args.job]).parameters:
            parser.error(f"{args.job} keeps no lasting warehouse")
        options["root"] = args.warehouse
    spark = build_session(master=args.master)
    df = known[args.job](spark, args.source_dir, **options)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
