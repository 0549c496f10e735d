"""Delivered CSV files.  All records are made up for the tests, the broken ones on purpose."""

import os
import tempfile

import pytest

from cobranza.sources import delivered_csv as D
from cobranza.sources.panel import PANEL_SCHEMA, SchemaMismatch

NAMES = [f.name for f in PANEL_SCHEMA.fields]
GOOD = {
    "identificacion": "7", "mes": "2025-03", "tipo_documento": '" CC "', "genero": '""', "departamento": '"a, ""b""\r\nc\\"', "banco": "x\ty ",
    "saldo_capital": "0.1", "dias_mora": "-1", "pago": "1", "fecha_carga": "2025-04-01 10:20:30.123456",
}


def deliver(files):
    """Write each list of records under the header order that it names."""
    folder = tempfile.mkdtemp(prefix="delivery-")
    for k, (names, records) in enumerate(files):
        lines = [",".join(names)] + [r if isinstance(r, str) else ",".join(r.get(n.strip().lower().replace(" ", "_"), "") for n in names) for r in records]
        with open(os.path.join(folder, f"{k}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines) + "\n")
    return folder


def test_columns_by_name_and_exact_text(spark):
    other = [n.upper().replace("_", " ") for n in reversed(NAMES)] + ["Otra Columna"]
    rows = D.read_delivery(spark, deliver([(NAMES, [GOOD]), (other, [GOOD | {"identificacion": "8", "otra_columna": "z"}])])).collect()
    assert [r.record for r in rows] == [None, None] and {r.identificacion for r in rows} == {7, 8}
    for r in rows:
        assert (r.tipo_documento, r.genero, r.departamento, r.banco, r.rango_edad_probable) == (" CC ", None, 'a, "b"\r\nc\\', "x\ty ", None)
        assert (r.saldo_capital, r.dias_mora, r.pago, r.fecha_carga.microsecond) == (0.1, -1, 1, 123456)


def test_broken_records_are_set_aside(spark):
    bad = [GOOD | {"pago": "yes"}, GOOD | {"dias_mora": "1.5"}, GOOD | {"fecha_carga": "soon"}, "1,2025-01", ",".join(["1"] * 30)]
    fine = [GOOD, GOOD | {"mes": "sin mes"}, GOOD | {"identificacion": "9999999999"}, GOOD | {"saldo_capital": "NaN", "mes": "2025-04"}]
    out = tempfile.mkdtemp(prefix="ingested-")
    curated = D.ingest_delivery(spark, deliver([(NAMES, bad + fine)]), out)
    assert sorted((str(r.mes), r.saldo_capital) for r in curated.collect()) == [("2025-03-01", 0.1), ("2025-04-01", None)]
    reasons = spark.read.parquet(os.path.join(out, "quarantine")).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in reasons} == {"bad_record": 5, "bad_month": 1, "placeholder_id": 1}


def test_missing_column_is_named(spark):
    with pytest.raises(SchemaMismatch, match="missing column banco"):
        D.read_delivery(spark, deliver([(NAMES, [GOOD]), ([n for n in NAMES if n != "banco"], [GOOD])]))
