"""Run one job from the command line.

    python -m roadsight JOB TABLES_DIR [--out PATH] [--format parquet|csv|json] [--show N]

TABLES_DIR holds ``offence_reports.parquet`` and the request tables.  With
``--out`` the result is written there (the path must not exist yet);
otherwise ``--show`` rows are printed.  Spark settings come from ``spark-submit`` / the environment.
"""

from __future__ import annotations

import argparse

from roadsight.plans.catalog import JOBS
from roadsight.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadsight", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
