"""Approximate queries stay within their stated error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from cobranza.functions.columns import parse_month
from cobranza.plans import profile_queries as PR
from cobranza.sources.panel import read_raw_panel


@pytest.fixture(scope="module")
def mid(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_debtors_within_three_percent(spark, mid):
    got = {r.mes: r for r in PR.approx_distinct_debtors(spark, mid).collect()}
    raw = read_raw_panel(spark, mid).select(parse_month("mes").alias("mes"), "identificacion").where("mes IS NOT NULL")
    exact = {r.mes: r for r in raw.groupBy("mes").agg(F.count(F.lit(1)).alias("rows"),
                                                      F.countDistinct("identificacion").alias("d")).collect()}
    total = raw.agg(F.countDistinct("identificacion").alias("d"), F.count(F.lit(1)).alias("rows")).first()
    exact[None] = total
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert got[k].rows == e.rows
        assert abs(got[k].debtors - e.d) <= 0.03 * e.d


def test_approx_describe_within_rank_bounds(spark, mid):
    raw = read_raw_panel(spark, mid)
    for r in PR.approx_describe_numeric(spark, mid).collect():
        col = F.col(r.column_name).cast("double")
        values = raw.select(F.when(F.isnan(col), None).otherwise(col).alias("v")).where("v IS NOT NULL")
        n = r["count"]
        exact_distinct = values.distinct().count()
        assert abs(r.approx_distinct - exact_distinct) <= 0.05 * exact_distinct
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            below = values.where(F.col("v") < v).count()
            upto = values.where(F.col("v") <= v).count()
            # Some rank held by the value lies within 1% of n from q * n.
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n
