"""Run one job from the command line and store or show its result.

    spark-submit shoplens/cli.py top_revenue_days --base /lake/landed --out /lake/reports/top_days
    python -m shoplens.cli customer_segmentation --base /lake/landed --param as_of=2024-12-31 --show 20

Parameters given with ``--param name=value`` are passed to the job as text;
integers are converted. Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from shoplens.plans import (activity, clickstream, estimates, history, layout, marketing, models, orders_mart, privacy,
                            product_funnel, quality, revenue, segmentation, shop, star)
from shoplens.session import build_session

MODULES = (activity, clickstream, estimates, history, layout, marketing, models, orders_mart, privacy, product_funnel,
           quality, revenue, segmentation, shop, star)


def jobs() -> dict:
    """Every job of the plans modules: public functions taking (spark, base_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("--base", required=True, help="folder of the landed tables")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--out", help="write the result as parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"shoplens-{args.job}")
    params = dict(p.split("=", 1) for p in args.param)
    result = jobs()[args.job](spark, args.base, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
