"""Check that each query with a SQL definition returns exactly the same rows as that definition."""

import pytest

from lendfunnel.catalog import discover_queries
from lendfunnel.definitions import list_definition_names
from tests.comparing import assert_matches_definition

QUERIES = discover_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in list_definition_names()]
# Reports are excluded: test_refresh.py checks their stored output after one refresh of the sample tables.
SAMPLE_DATA_QUERIES = [
    name
    for name in discover_queries("plans", "analysis")
    if name in QUERIES_WITH_DEFINITIONS
]


@pytest.mark.parametrize("name", SAMPLE_DATA_QUERIES)
def test_query_matches_definition_on_sample_tables(spark, sample_dir, name):
    assert_matches_definition(QUERIES[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize(
    "name",
    [
        "source_validation",
        "tracking_log_load",
        "incremental_audience_merge",
        "seller_history_merge",
        "renewal_chains",
        "rolling_reach",
        "fx_gap_audit",
        "stream_daily_reach",
    ],
)
def test_query_matches_definition_on_empty_tables(spark, empty_dir, name):
    assert_matches_definition(QUERIES[name](spark, empty_dir), name, empty_dir)
