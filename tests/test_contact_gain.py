"""The effect of a call: smaller than the plain difference in payment rates, and blind to calls already made."""

import os

from pyspark.sql import functions as F

from cobranza.plans import contact_gain as G
from cobranza.plans import panel_queries as PQ
from cobranza.sources.panel import read_raw_new_month, read_raw_panel


def test_contact_gains(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rate = {r.c: r.p for r in PQ.ingest_panel(spark, folder).groupBy(F.col(G.CONTACT).alias("c")).agg(F.avg("pago").alias("p")).collect()}
    rows = G.contact_gain_plan(spark, folder).orderBy("orden").collect()
    mean = sum(r.efecto for r in rows) / len(rows)
    assert (rate[1] - rate[0]) / 5 <= mean < rate[1] - rate[0]
    assert [r.orden for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r.efecto, r.identificacion, r.mes))


def test_own_contact_changes_nothing(spark, small):
    raw, new = read_raw_panel(spark, small), read_raw_new_month(spark, small)
    called = new.withColumn(G.CONTACT, 1 - F.col(G.CONTACT))
    a, b = ({r.identificacion: round(r.efecto, 9) for r in G.contact_gains(raw, rows).collect()} for rows in (new, called))
    assert a == b and a


def test_the_panel_is_curated_once(spark, small):
    raw, seen = read_raw_panel(spark, small), spark.sparkContext.accumulator(0)
    counted = F.udf(lambda label: seen.add(1) or label, "int").asNondeterministic()
    assert G.contact_gains(raw.withColumn("pago", counted("pago")), read_raw_new_month(spark, small)).count() > 0
    assert 0 < seen.value <= raw.count()
