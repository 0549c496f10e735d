"""Fitted models follow the panel's files."""

import shutil

import pyarrow.parquet as pq

from cobranza.plans import model_queries as MQ


def test_new_month_trains_on_every_labeled_month(spark):
    months = spark.sql("select date'2025-12-01' as mes union all select date'2026-01-01'")
    settings = MQ.all_labeled(months)
    assert (settings.train_end, settings.val_end) == (202601, 202601)
