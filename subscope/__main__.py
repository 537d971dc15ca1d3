"""Run one query from the command line.

    python -m subscope QUERY DATA_DIR [--out PATH] [--as-of YYYY-MM-DD] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a new folder at PATH.
"""

from __future__ import annotations

import argparse
import inspect

from subscope import jobs
from subscope.session import AS_OF_SETTING, build_session


def available() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m subscope", description=__doc__)
    parser.add_argument("query", choices=available())
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--as-of")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.as_of:
        spark.conf.set(AS_OF_SETTING, args.as_of)
    result = getattr(jobs, args.query)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
