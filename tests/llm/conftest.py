"""Shared fixtures for the text operator tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import to_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_conflicting_columns


@pytest.fixture(scope="session")
def sample_rows(small_dir) -> list[tuple]:
    """Sample documents as (doc_id, text, lang, source) tuples."""
    columns = ["doc_id", "text", "lang", "source"]
    return to_tuples(
        pq.read_table(Path(small_dir, "documents.parquet"), columns=columns)
    )


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def odd_rows(request) -> list[tuple]:
    return request.param


@pytest.fixture
def odd_docs(spark, odd_rows, as_on_a_cluster):
    """Edge-case or empty documents with conflicting column names and cluster-like query plans."""
    return with_conflicting_columns(make_documents(spark, odd_rows))
