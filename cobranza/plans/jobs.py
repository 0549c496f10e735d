"""Batch jobs that write their results, and a command line to run them.

Each job reads the tables under an input folder and writes parquet tables
(or CSV for the ranked export) under an output folder.  Every write replaces
its target, so a rerun, or a restart after a failure, leaves exactly one copy
of each output and never duplicates rows.

    python -m cobranza.plans.jobs ingest   --input DIR --output DIR
    python -m cobranza.plans.jobs features --input DIR --output DIR
    python -m cobranza.plans.jobs score    --input DIR --output DIR
    python -m cobranza.plans.jobs propensity --input DIR --output DIR
    python -m cobranza.plans.jobs export   --input DIR --output DIR [--model M --month YYYY-MM-DD]
"""

from __future__ import annotations

import argparse
import datetime as _dt
import os

from pyspark.sql import SparkSession

from cobranza.plans import features as FE
from cobranza.plans import model_queries as MQ
from cobranza.plans import score_queries as SQ
from cobranza.sources import curate as CU
from cobranza.sources.panel import read_raw_new_month, read_raw_panel, read_scores
from cobranza.sources.sinks import write_table


def run_ingest(spark: SparkSession, folder: str, out: str) -> None:
    """Curated panel partitioned by month, and quarantined rows with their reason."""
    raw = read_raw_panel(spark, folder)
    write_table(CU.curate(raw), os.path.join(out, "curated"), ["mes"])
    write_table(CU.quarantined(raw), os.path.join(out, "quarantine"), ["reason"])


def run_features(spark: SparkSession, folder: str, out: str) -> None:
    """Feature table partitioned by month (history computed over all months first)."""
    curated = CU.curate(read_raw_panel(spark, folder))
    write_table(FE.build_features(curated), os.path.join(out, "features"), ["mes"])


def run_new_month(spark: SparkSession, folder: str, out: str) -> None:
    """Curated and quarantined new-month rows, their features and their ranked scores."""
    raw_new = read_raw_new_month(spark, folder)
    curated_panel = CU.curate(read_raw_panel(spark, folder))
    write_table(CU.quarantined(raw_new), os.path.join(out, "new_month_quarantine"), ["reason"])
    write_table(FE.new_month_features(curated_panel, FE.curate_new_month(raw_new)),
                os.path.join(out, "new_month_features"))
    write_table(MQ.score_new_month(spark, folder), os.path.join(out, "new_month_scores"))


def run_export(spark: SparkSession, folder: str, out: str, modelo: str = SQ.EXPORT_MODEL,
               mes: _dt.date = SQ.EXPORT_MONTH) -> None:
    """One model-month of exported scores as a ranked CSV with a header."""
    SQ.write_export(SQ.ranked_export(read_scores(spark, folder), modelo, mes), os.path.join(out, "export"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cobranza.plans.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["ingest", "features", "score", "propensity", "export"])
    parser.add_argument("--input", required=True, help="folder with the portfolio parquet tables")
    parser.add_argument("--output", required=True, help="folder for the written tables")
    parser.add_argument("--model", default=SQ.EXPORT_MODEL)
    parser.add_argument("--month", default=SQ.EXPORT_MONTH.isoformat())
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cobranza-{args.job}").getOrCreate()
    if args.job == "ingest":
        run_ingest(spark, args.input, args.output)
    elif args.job == "features":
        run_features(spark, args.input, args.output)
    elif args.job == "score":
        run_new_month(spark, args.input, args.output)
    elif args.job == "propensity":
        MQ.run_propensity_job(spark, args.input, args.output)
    else:
        run_export(spark, args.input, args.output, args.model, _dt.date.fromisoformat(args.month))


if __name__ == "__main__":
    main()
