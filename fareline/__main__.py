"""Command line: run a job or a named query over a data folder.

    python -m fareline clean     DATA_DIR            # store cleaned trips + lookup, print where
    python -m fareline clean-file INPUT OUTPUT [--input-format csv] [--output-format csv]
                                                     # clean one raw file into OUTPUT/{trips,lookup}
    python -m fareline report    DATA_DIR            # print the dashboard's numbers
    python -m fareline integrate DATA_DIR            # integrate and load trips and lookup
    python -m fareline query NAME DATA_DIR [--out PATH]   # any named query; show or write it

The session takes its settings from ``spark-submit`` / the environment; ``spark.checkpoint.dir``
must name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from fareline.plans import encoding, geocoding, jobs, reports, streams
from fareline.session import build_session, storage_dir

MODULES = (reports, encoding, geocoding, jobs, streams)


def named_queries() -> dict:
    """Every function of the plan modules that takes ``(spark, data_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if (fn.__module__ == module.__name__ and list(sig.parameters)[:2] == ["spark", "data_dir"]
                    and returns_frame and not name.startswith("_")):
                found[name.removesuffix("_query")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fareline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("clean", "report", "integrate"):
        p = sub.add_parser(command)
        p.add_argument("data_dir")
    f = sub.add_parser("clean-file")
    f.add_argument("input")
    f.add_argument("output")
    f.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])
    f.add_argument("--output-format", default="parquet", choices=["parquet", "csv"])
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("data_dir")
    q.add_argument("--out", help="write the result as Parquet to this new folder instead of "
                   "showing it (an existing folder is an error)")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "clean":
        jobs.cleaned_outputs(spark, args.data_dir)
        print(f"cleaned trips and lookup stored under {storage_dir(spark)}")
    elif args.command == "clean-file":
        out = jobs.clean_once(spark, args.input, args.output, fmt=args.output_format,
                              input_format=args.input_format)
        print(f"{out['trips'].count()} cleaned trips in {args.output}")
    elif args.command == "report":
        jobs.trip_report_query(spark, args.data_dir).show(200, truncate=False)
    elif args.command == "integrate":
        print(f"{jobs.integrate_trips(spark, args.data_dir).count()} integrated trips loaded")
    else:
        queries = named_queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name!r}; known: {', '.join(sorted(queries))}")
        result = queries[args.name](spark, args.data_dir)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()
