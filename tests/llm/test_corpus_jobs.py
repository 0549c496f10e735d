"""Every corpus job over a whole folder of odd rows, and the pipeline."""

import hashlib
import os
from zlib import crc32

import pyarrow.parquet as pq
import pytest
import sentencepiece
from cobranza.llm import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def documents(folder):
    return {r["doc_id"]: r for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()}


def rows(job, spark, folder):
    return job(spark, folder).collect()


def test_jobs_on_pages(spark, folder):
    n = pq.read_table(f"{folder}/pages.parquet").num_rows
    assert all(r.n_chars == len(r.text) for r in rows(queries.page_main_text, spark, folder))
    verdicts = rows(queries.page_url_verdicts, spark, folder)
    assert len(verdicts) == n and {r.verdict for r in verdicts} <= {"allow", "block"}
    assert all(r.verdict == "block" for r in verdicts if r.rule == "net/")
