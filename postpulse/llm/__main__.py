"""Run one of the corpus reports over a folder of tables and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from postpulse.llm.queries import REPORTS
from postpulse.session import build_session
from postpulse.sources import scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Write the report and clean up its intermediate tables in the shared scratch directory."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m postpulse.llm", description=__doc__
    )
    parser.add_argument("report", choices=reports)
    parser.add_argument("corpus", help="folder of <table>.parquet inputs")
    parser.add_argument("output", help="the new table")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch.cleaned_up(spark):
        reports[args.report](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
