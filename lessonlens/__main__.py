"""Command line: run a named job over a tables folder.

    python -m lessonlens list
    python -m lessonlens run course_ranking /data/learning /data/out/ranking
    python -m lessonlens stream course_ranking_stream /data/learning /shared/work/ranking
    python -m lessonlens report course_ranking /data/out/ranking '/exports/views-*.csv' /exports/chapters.csv /exports/titles.csv

``run`` writes the job's result as Parquet to the output folder (which must not
exist yet).  ``stream`` processes what has arrived and stops; run it again with
the same work folder to continue from its checkpoint.  ``report`` reads text and
CSV export files and writes the report's lines as text.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lessonlens.jobs import BATCH_JOBS, STREAM_JOBS
from lessonlens.plans.reports import REPORTS, write_report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lessonlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run a batch job and write its result")
    run.add_argument("job", choices=sorted(BATCH_JOBS))
    run.add_argument("tables_dir")
    run.add_argument("output_dir")
    stream = sub.add_parser("stream", help="run a streaming job over what has arrived")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    stream.add_argument("tables_dir")
    stream.add_argument("work_dir")
    report = sub.add_parser("report", help="write a report from export files")
    report.add_argument("report", choices=sorted(REPORTS))
    report.add_argument("output_dir")
    report.add_argument("files", nargs="+", help="; ".join(f"{name}: {', '.join(files)}" for name, (_, files) in REPORTS.items()))
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(BATCH_JOBS):
            print(f"run     {name}")
        for name in sorted(STREAM_JOBS):
            print(f"stream  {name}")
        return 0

    spark = SparkSession.builder.appName(f"lessonlens-{args.command}").getOrCreate()
    if args.command == "report":
        write_report(spark, args.report, args.output_dir, *args.files)
    elif args.command == "run":
        BATCH_JOBS[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    else:
        STREAM_JOBS[args.job](spark, args.tables_dir, args.work_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
