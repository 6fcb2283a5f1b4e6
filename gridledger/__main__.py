"""Run all jobs from the command line: python -m gridledger TABLES OUTPUT [--start-year Y --end-year Y]."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gridledger.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridledger", description="Clean, link, geocode and publish facility reports.")
    parser.add_argument("tables", help="folder of the raw tables")
    parser.add_argument("output", help="folder to write the tables and CSV exports to")
    parser.add_argument("--start-year", type=int, help="first year of the first reporting period")
    parser.add_argument("--end-year", type=int, help="last year of the last reporting period")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("gridledger").getOrCreate()
    jobs.run_years(spark, args.tables, jobs.Outputs(args.output), args.start_year, args.end_year).show(50, truncate=False)


if __name__ == "__main__":
    main()
