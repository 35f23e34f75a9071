"""Run one job from the command line.

    python -m modelwright run modelwright.plans.run_reports:model_run_summary /data/ops --out /data/reports/summary
    python -m modelwright show modelwright.plans.name_reports:top_names /data/raw

A job is any function ``job(spark, data_dir)`` returning a DataFrame. ``run`` writes the result as
Parquet (replacing ``--out``); ``show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import importlib

from modelwright.session import build_session


def load_job(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="modelwright")
    parser.add_argument("action", choices=["run", "show"])
    parser.add_argument("job", help="module:function, e.g. modelwright.plans.run_reports:model_run_summary")
    parser.add_argument("data_dir", help="folder of input tables, one <table>.parquet each")
    parser.add_argument("--out", help="output folder for 'run'")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    parser.add_argument("--rows", type=int, default=20, help="rows printed by 'show'")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    df = load_job(args.job)(spark, args.data_dir)
    if args.action == "show":
        df.show(args.rows, truncate=False)
    else:
        if not args.out:
            parser.error("run needs --out")
        df.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
