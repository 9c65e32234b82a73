"""Run one named job over a folder of input tables and write its result.

    python -m coview JOB DATA_DIR OUTPUT [--format parquet] [--master local[8]] [--work DIR]

The result is written with save mode ``errorifexists``, so an existing
output is never replaced.  Under ``spark-submit`` the master and the shared
``spark.checkpoint.dir`` come from the submit configuration.
"""

from __future__ import annotations

import argparse
import inspect

from coview import catalog
from coview.session import CHECKPOINT_CONF, build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(catalog, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == catalog.__name__
                  and list(inspect.signature(f).parameters) == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coview", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the input tables as Parquet")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("--master", default=None, help="Spark master when not run under spark-submit")
    parser.add_argument("--work", default=None, help="shared folder for stored tables (spark.checkpoint.dir)")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app=f"coview-{args.job}",
                          conf={CHECKPOINT_CONF: args.work} if args.work else None)
    try:
        result = getattr(catalog, args.job)(spark, args.data_dir)
        result.write.mode("errorifexists").format(args.format).save(args.output)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
