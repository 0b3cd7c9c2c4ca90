"""Command-line runner: ``python -m ledgerlake <job> --source <folder> [--master local[8]]``.

Runs one job over a folder of raw tables and prints its row count, or, with
``--show N``, its first rows. Writing jobs put their output under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from ledgerlake.plans import analytics, extract, layers, load, quality_jobs, stage, stream_jobs
from ledgerlake.session import build_session

JOBS = {
    "fact": analytics.build_fact_job,
    "summary": analytics.transaction_summary_report,
    "dimension": analytics.contract_dimension_report,
    "extract-claims": extract.extract_claim_payments,
    "stage-rates": stage.copy_rates_to_stage,
    "stage-ledger": stage.stage_ledger_deliveries,
    "load-fact": load.load_fact_incrementally,
    "load-products": load.load_products,
    "warehouse": load.run_warehouse,
    "layers": layers.run_layers,
    "totals-view": load.totals_by_level,
    "publish-claims": quality_jobs.validated_claims,
    "validate": quality_jobs.validation_run,
    "gate": quality_jobs.gate_transactions,
    "stream-stage": stream_jobs.stream_stage_ledger,
    "stream-land": stream_jobs.stream_land_ledger,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    spark = build_session(args.master or "local[*]", app_name=f"ledgerlake-{args.job}",
                          shuffle_partitions=args.shuffle_partitions)
    result = JOBS[args.job](spark, args.source)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {result.count()} rows")
    spark.stop()


if __name__ == "__main__":
    main()
