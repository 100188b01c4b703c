"""Command line: run one job over a data folder and show or save its result.

    python -m postlens <job> --data-dir DIR [--show N | --output PATH]

``<job>`` is the name of a function in ``postlens.plans`` taking
``(spark, data_dir)``, e.g. ``clean_and_label``, ``topic_sentiment``,
``hashtag_counts`` or ``train_and_evaluate``.

    python -m postlens scheduled_run --data-dir DIR --work-dir DIR

does one run of the schedule and keeps its files in the work folder, from where
the next run goes on. ``all_runs`` does the separate runs in turn and trains.
"""

from __future__ import annotations

import argparse
import inspect

from postlens.plans import cleaning, history, landing, learning, reports, runs, schedule, search, streams, topics
from postlens.session import build_session

MODULES = (cleaning, topics, search, reports, learning, streams, landing, history)


def jobs() -> dict:
    """Public ``(spark, data_dir)`` functions of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "data_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_folder and rest_optional:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m postlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name; 'list' prints the names")
    parser.add_argument("--data-dir", help="folder with one Parquet table per name")
    parser.add_argument("--work-dir", help="folder of the runs' files, for scheduled_run and all_runs")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)
    available = jobs()
    if args.work_dir:
        available["scheduled_run"] = lambda spark, data_dir: schedule.one_scheduled_run(spark, data_dir, args.work_dir)
        available["all_runs"] = lambda spark, data_dir: runs.all_runs(spark, data_dir, args.work_dir)
    if args.job == "list":
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing --data-dir; try 'list'")
    spark = build_session(f"postlens-{args.job}", master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
