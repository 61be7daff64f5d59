from __future__ import annotations

import pytest

from tests.llm.texts import EDGE_CASE_SCHEMA, make_edge_case_rows, make_df


@pytest.fixture(scope="session")
def awkward(spark):
    """Edge-case documents: nulls, empty and long texts, duplicate rows and IDs, column clashes."""
    return make_df(spark, make_edge_case_rows(), EDGE_CASE_SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return make_df(spark, [], EDGE_CASE_SCHEMA)
