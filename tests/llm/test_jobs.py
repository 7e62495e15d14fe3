"""Every corpus job, and the pipeline, on the small tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from rfmstore.llm import jobs
from rfmstore.sources.tables import read_table

PER_DOCUMENT = [jobs.repeated_substrings, jobs.repeated_passages, jobs.toxicity_scores,
                jobs.near_duplicate_groups, jobs.personal_data, jobs.licence_notices]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_one_row_per_document(spark, small_tables, job):
    ids = lambda frame: sorted(r.doc_id for r in frame.select("doc_id").collect())
    assert ids(job(spark, small_tables)) == ids(read_table(spark, small_tables, "documents"))


def test_other_jobs_return_rows(spark, small_tables):
    assert jobs.archived_pages(spark, small_tables).count() == read_table(spark, small_tables, "pages").count()
    assert jobs.nearest_embeddings(spark, small_tables).count() % 5 == 0
    assert jobs.benchmark_leaks(spark, small_tables).count() > 0
    assert jobs.mixed_sources(spark, small_tables).count() > 0


def test_pipeline_keeps_columns(spark, small_tables):
    docs = read_table(spark, small_tables, "documents")
    corpus = corpus_pipeline.run(spark, small_tables)
    assert corpus.columns == docs.columns and corpus.count() > docs.count() / 3
