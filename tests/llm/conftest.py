"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_df, with_conflicting_columns
from tests.support import fetch_sql_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents: nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_df(spark, [])


@pytest.fixture(scope="session")
def odd_labels(spark):
    """Labels that are all invalid: null, out of range, conflicting, or without a matching document."""
    rows = [(None, 1, 1), (1, None, None), (2, 7, -1), (6, 0, 0), (6, 1, 1), (99, 1, 1)]
    return make_df(spark, rows, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return dict(fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents"))
