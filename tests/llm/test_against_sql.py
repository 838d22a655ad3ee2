"""Compare corpus queries that have a SQL equivalent against DuckDB reference results."""

from collections import Counter

import pytest

from claimhouse.llm import queries, sql
from tests.llm.support import sql_rows
from tests.support import row_multiset

STATEMENTS = {
    queries.substring_dedup: sql.WORDS_KEPT_AFTER_REPEATS,
    queries.benchmark_contamination: sql.BENCHMARK_HITS,
    queries.warc_round_trip: sql.PAYLOADS_AND_REVISITS,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_duckdb_on_sample_corpus(spark, sample_dir, query):
    assert row_multiset(query(spark, sample_dir)) == Counter(
        sql_rows(STATEMENTS[query], sample_dir)
    )
