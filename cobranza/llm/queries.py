"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

``documents`` holds texts, ``pages`` raw web pages and ``benchmark`` the test
items that must not be trained on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobranza.llm import (
    credentials,
    decontaminate,
    languages,
    main_text,
    piece_encoding,
    quality,
    simhash,
    token_counts,
    url_rules,
)
from cobranza.llm.url_rules import Rule

SITE_RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements of every document and whether the web-text policy keeps it."""
    rows = quality.ledger(_table(spark, folder, "documents"))
    return rows.select(
        F.col("doc.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"),
        quality.passes(quality.WEB_TEXT).alias("kept"),
        "failures",
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = piece_encoding.encode(_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract(_table(spark, folder, "pages"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from the labelled three quarters that are not held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = _table(spark, folder, "documents")
    model = languages.learn(docs.where(~held_out))
    found = languages.main_language(languages.label_spans(docs, model))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed by the site rules, following redirects and canonical links."""
    pages = _table(spark, folder, "pages")
    return url_rules.judge(pages, url_rules.alias_links(pages), SITE_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its number of edits."""
    return decontaminate.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many show by themselves, and all spans with those that only their neighbours give away."""
    found = credentials.find_secrets(_table(spark, folder, "documents"))
    plain = ["assign", "access", "hex"]
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin([credentials.KINDS.index(k) for k in kinds]))
    return found.select(
        "doc_id",
        *[F.size(of([k])).cast("bigint").alias(f"n_{k}") for k in plain],
        F.sha2(credentials.listed(of(plain)), 256).alias("base_sha256"),
        credentials.listed(F.col("spans")).alias("spans"),
    )
