"""Command line: run the whole workflow over a folder of loan tables or CSV files, or score loans by an earlier run.

    python -m lendscope --tables /data/loans --out /shared/loan-runs/2027-01 [--merge-outcomes] [--stop-after model]
    python -m lendscope --csv-files /data/loan-csv --out /shared/loan-runs/2027-02
    python -m lendscope --csv-files /data/new-loans --score-with /shared/loan-runs/2027-01 --out /shared/scores/2027-03

Re-running with the same ``--out`` resumes: committed stages are skipped.
"""

from __future__ import annotations

import argparse

from lendscope.operators.versions import latest_loan_versions
from lendscope.plans.run import STAGES, RunFolder, csv_loans, run_workflow, score_with_stored_model
from lendscope.session import build_session
from lendscope.sources.tables import read_loan_book


def main(argv: list | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lendscope", description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder with loan_book.parquet (and loan_outcomes.parquet)")
    source.add_argument("--csv-files", help="folder of headed CSV files of loans, to run on instead of tables")
    parser.add_argument("--score-with", metavar="RUN", help="only score the loans, by the model and statistics that this earlier run stored")
    parser.add_argument("--out", required=True, help="output folder on shared storage; re-use it to resume")
    parser.add_argument("--merge-outcomes", action="store_true", help="apply the latest servicing outcomes first")
    parser.add_argument("--stop-after", choices=STAGES, default=None)
    parser.add_argument("--ingest", action="store_true", help="also parse delivered CSV lines (loan_csv_lines, loan_files)")
    parser.add_argument("--from-csv", action="store_true", help="run on the delivered CSV lines instead of loan_book")
    parser.add_argument("--master", default=None, help="Spark master, for local runs such as local[8]")
    args = parser.parse_args(argv)
    spark = build_session("lendscope-run", master=args.master)
    if args.score_with:
        loans = csv_loans(spark, args.csv_files) if args.csv_files else latest_loan_versions(read_loan_book(spark, args.tables))
        score_with_stored_model(RunFolder(spark, args.score_with), loans).write.parquet(args.out)
        return
    run = run_workflow(
        spark,
        args.tables,
        args.out,
        merge_outcomes=args.merge_outcomes,
        stop_after=args.stop_after,
        ingest=args.ingest,
        from_csv=args.from_csv,
        csv_files=args.csv_files,
    )
    for stage in STAGES:
        print(stage, "committed" if run.is_done(stage) else "pending")


if __name__ == "__main__":
    main()
