"""Every job runs over whole tables, writes its result, and returns one row per input row."""

import os

import pytest

from tests.conftest import data_root
from tierpay.llm import queries

JOBS = {
    queries.licence_scan: "documents", queries.token_round_trip: "documents", queries.url_verdicts: "pages",
    queries.page_archives: "pages", queries.benchmark_leaks: "documents", queries.document_shards: "documents",
    queries.document_languages: "documents", queries.similar_documents: "documents", queries.document_id_files: "documents"}


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_one_row_per_row(spark, tmp_path, job):
    folder = os.path.join(data_root(), "odd")
    job(spark, folder).write.parquet(str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == spark.read.parquet(f"{folder}/{JOBS[job]}.parquet").count()
