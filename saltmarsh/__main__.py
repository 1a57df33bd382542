"""Command line: ``python -m saltmarsh JOB ROOT [--output PATH] [--show N]``.

Runs one job over the tables under ROOT. Jobs that write take ``--output``; the result
DataFrame is shown (``--show``) or, with ``--show 0``, only run to completion.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from saltmarsh.plans import buyer_activity, daily_sales, generate, order_book, order_layout, order_reports, order_store, order_tables, revenue_sample, run_history, run_logs, sales, sales_delivery, sales_repair, skew

MODULES = (order_book, order_reports, order_tables, order_store, order_layout, buyer_activity, revenue_sample, skew, sales, sales_delivery, sales_repair, daily_sales, run_logs, run_history, generate)


def jobs() -> dict:
    """Every public job of the plan modules, by name: ``f(spark, root, ...) -> DataFrame``
    whose other parameters all have defaults."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if [p.name for p in params[:2]] != ["spark", "root"]:
                continue
            if any(p.default is inspect.Parameter.empty for p in params[2:]):
                continue
            if sig.return_annotation not in ("DataFrame", DataFrame):
                continue
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="saltmarsh", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--output")
    parser.add_argument(
        "--event-logs", action="store_true", help="ROOT is a Spark event-log folder (for the event-log jobs)"
    )
    parser.add_argument(
        "--sales-csv", action="store_true", help="ROOT is a folder of daily sales CSV files (for the sales jobs)"
    )
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"saltmarsh-{args.job}").getOrCreate()
    fn = available[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {"output": args.output} if args.output and "output" in params else {}
    if args.event_logs:
        if "lines" not in params:
            parser.error(f"{args.job} does not read event logs")
        from saltmarsh.sources.run_logs import read_event_log_dir

        kwargs["lines"] = read_event_log_dir(spark, args.root)
    if args.sales_csv:
        if "raw" not in params:
            parser.error(f"{args.job} does not read sales files")
        from saltmarsh.sources.sales_files import read_sales_csv

        kwargs["raw"] = read_sales_csv(spark, args.root)
    result = fn(spark, args.root, **kwargs)
    if args.show > 0:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
