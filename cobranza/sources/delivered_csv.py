"""The monthly panel from delivered CSV files.

Deliveries differ in the order and the spelling of their columns, so every
file's header is read first and its columns are found by name.  Fields are read
as text and then converted, which tells an empty field from an unreadable one:
a record that doesn't fit is set aside, and the rest of the file is loaded.
"""

from __future__ import annotations

import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobranza.functions.columns import normalize_names
from cobranza.session import run_folder
from cobranza.sources.curate import curate, quarantine_reason
from cobranza.sources.panel import PANEL_SCHEMA, SchemaMismatch
from cobranza.sources.sinks import written

# Quotes are doubled within quoted text, which may hold commas and line breaks; blanks belong to the text.
FORMAT = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
BAD_RECORD = "bad_record"
MALFORMED = "_malformed"
# Headers that are read at the same time; each takes a small job.
HEADERS_AT_ONCE = 8
ZONE = r":.*(Z|[+-]\d\d:?\d\d)\z"


def read_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Normalised column names of every file; an error names a file that lacks an expected column."""
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = dict(zip(files, pool.map(lambda f: normalize_names(spark.read.options(**FORMAT).csv(f).columns), files)))
    for file, names in headers.items():
        if missing := [f.name for f in PANEL_SCHEMA.fields if f.name not in names]:
            raise SchemaMismatch(f"{file}: missing column " + ", ".join(missing))
    return headers


def _value(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.TimestampType):  # times without a zone are UTC
        text = F.when(text.rlike(ZONE), text).otherwise(F.concat(text, F.lit("+00:00")))
    return text.try_cast(kind)


def _records(spark: SparkSession, files: list[str], names: list[str]) -> DataFrame:
    """Typed rows of files with the same header, with ``record`` (the fields as text) where a record doesn't fit."""
    fields = [T.StructField(f"_{k}", T.StringType()) for k in range(len(names))]
    schema = T.StructType([*fields, T.StructField(MALFORMED, T.StringType())])
    # Unread columns are parsed too, so that a record with too many or too few fields is noticed.
    reader = spark.read.schema(schema).options(**FORMAT, columnNameOfCorruptRecord=MALFORMED, columnPruning=False)
    text = {f.name: F.nullif(F.col(f"_{names.index(f.name)}"), F.lit("")) for f in PANEL_SCHEMA.fields}
    values = {f.name: _value(text[f.name], f.dataType) for f in PANEL_SCHEMA.fields}
    unreadable = reduce(Column.__or__, [text[c].isNotNull() & v.isNull() for c, v in values.items()])
    whole = F.to_json(F.struct(*[t.alias(c) for c, t in text.items()]))
    record = F.coalesce(F.col(MALFORMED), F.when(unreadable, whole))
    return reader.csv(files).select(*[v.alias(c) for c, v in values.items()], record.alias("record"))


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path`` with the panel's columns and types, and ``record``, null where the record fits.

    An empty field is null, quoted or not; other text is kept exactly.
    """
    by_header = defaultdict(list)
    for file, names in read_headers(spark, path).items():
        by_header[tuple(names)].append(file)
    return reduce(DataFrame.unionByName, [_records(spark, files, list(names)) for names, files in by_header.items()])


def ingest_delivery(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load delivered files: write ``out/quarantine`` by reason and ``out/curated`` by month; return the curated panel."""
    rows = written(read_delivery(spark, path), os.path.join(run_folder(spark, "delivery"), "records"))
    fits = F.col("record").isNull()
    reason = F.when(~fits, F.lit(BAD_RECORD)).otherwise(quarantine_reason(rows))
    written(rows.withColumn("reason", reason).where("reason is not null"), os.path.join(out, "quarantine"), ["reason"])
    return written(curate(rows.where(fits).drop("record")), os.path.join(out, "curated"), ["mes"])
