"""Command-line entry: run one job over a data folder, or the whole assessment from raw files.

    python -m galeforce run monthly_delay_grid --data-dir /data/weather --out /out/grid
    python -m galeforce assess --delays /raw/delays --workbooks /raw/glossary --calls /raw/calls \\
        --legacy-calls /raw/legacy --storms /data/weather/storm_windows.parquet --out /out/assessment

The same works under ``spark-submit``; the session then comes from the submit settings, and
``--large-cluster`` adds the settings in :data:`galeforce.session.LARGE_CLUSTER_CONF`.
"""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from galeforce.plans import analysis, calls, history, joint, models, network, rail, reports, storms
from galeforce.plans.assessment import AssessmentInputs, run_assessment
from galeforce.session import LARGE_CLUSTER_CONF, build_session
from galeforce.sources.csv import write_csv

PLAN_MODULES = [rail, reports, analysis, storms, calls, joint, models, network, history]


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public plan function of ``(spark, data_dir)`` whose other parameters have defaults."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "data_dir"] and optional:
                jobs[name] = fn
    return jobs


def _write(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        write_csv(df, path)
    else:
        df.write.mode("overwrite").parquet(path)


def _session(args: argparse.Namespace) -> SparkSession:
    conf = LARGE_CLUSTER_CONF if args.large_cluster else None
    if args.master:
        return build_session(args.master, conf=conf)
    builder = SparkSession.builder.appName("galeforce")
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="galeforce", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--large-cluster", action="store_true", help="apply the large-cluster settings")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job over a data folder of input tables")
    run.add_argument("job", choices=sorted(available_jobs()))
    run.add_argument("--data-dir", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    assess = sub.add_parser("assess", help="run the whole assessment from raw files")
    for flag in ("--delays", "--workbooks", "--calls", "--legacy-calls", "--storms", "--out"):
        assess.add_argument(flag, required=True)
    args = parser.parse_args(argv)

    spark = _session(args)
    if args.command == "run":
        _write(available_jobs()[args.job](spark, args.data_dir), args.out, args.format)
    else:
        windows = spark.read.parquet(args.storms)
        inputs = AssessmentInputs(args.delays, args.workbooks, args.calls, args.legacy_calls, windows)
        for name, table in run_assessment(spark, inputs, args.out).items():
            _write(table, os.path.join(args.out, "tables", name), "parquet")
