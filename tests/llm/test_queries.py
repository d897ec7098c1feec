"""Every query over the smallest tables and the tables with odd rows."""

import os

import pytest

from pricewise.llm import queries

COLUMNS = {
    "mixed_sources": ["doc_id", "source", "size", "source_size", "target", "copies", "taken"],
    "resampled_documents": ["doc_id", "log_weight", "kept"],
    "text_quality": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                     "ratio", "bad_chunks", "kept"],
    "document_secrets": ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
    "repeated_passages": ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    "shared_lines": ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
    "overlapping_documents": ["doc_id", "n_shingles", "component_id", "kept"],
    "near_duplicate_documents": ["doc_id", "fingerprint", "component_id"],
}


@pytest.mark.parametrize("name", COLUMNS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_row_a_document(spark, name, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(data):
        pytest.skip("no such folder")
    found = getattr(queries, name)(spark, data)
    assert found.columns == COLUMNS[name]
    assert len(found.collect()) == spark.read.parquet(f"{data}/documents.parquet").count()


@pytest.mark.parametrize("name", ["benchmark_leaks", "document_licenses"])
def test_findings_name_documents(spark, name):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = {r.doc_id for r in getattr(queries, name)(spark, data).collect()}
    assert found and found <= {r.doc_id for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id").collect()}
