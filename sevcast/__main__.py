"""Command line: run a named job over a folder of tables.

    python -m sevcast list
    python -m sevcast run evaluate_scored_runs /data/tables --output /data/out/evaluation
    python -m sevcast run severity_heatmap /data/tables --show 20
    python -m sevcast run score_incident_table /data/tables --model /models/severity

Without ``--output`` the result is printed; with it, written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from sevcast.plans import evaluation, incidents, modeling, monitoring, serving, streams, topics, training_logs
from sevcast.session import build_session

_MODULES = (incidents, evaluation, training_logs, topics, modeling, serving, streams, monitoring)
_ALIASES = {"stratified_split": modeling.stratified_split_job}


def jobs() -> dict:
    """Every public job ``f(spark, data_dir) -> DataFrame`` of the plan modules."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame and name != "stratified_split_job":
                found[name] = fn
    found.update(_ALIASES)
    return dict(sorted(found.items()))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="sevcast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, for example local[8]")
    run.add_argument("--model", help="saved model of a scoring job, by its path")
    run.add_argument("--model-name", help="saved model of a scoring job, by its registered name")
    run.add_argument("--stage", help="stage of the registered model (Production if not given)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m sevcast list'")
    given = {"path": args.model, "name": args.model_name, "stage": args.stage}
    choice = {k: v for k, v in given.items() if v is not None}
    if choice and "choice" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} takes no saved model")
    spark = build_session(f"sevcast-{args.job}", master=args.master)
    result = available[args.job](spark, args.data_dir, **choice)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
