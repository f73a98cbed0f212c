"""Fixtures for the edge-case and empty corpora that every operator must handle."""

import pytest

from tests.llm.corpus import make_edge_case_documents, table


@pytest.fixture(scope="session")
def odd_corpus():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_table(spark, odd_corpus):
    return table(spark, odd_corpus, clashing=True)


@pytest.fixture(scope="session")
def no_documents(spark):
    return table(spark, [])
