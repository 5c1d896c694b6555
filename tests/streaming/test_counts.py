import pytest
from tallyhouse.streaming import counts, counts_sql
from tests.support import assert_matches_sql, query_name


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (counts.stream_host_hits, counts_sql.STREAM_HOST_HITS),
        (counts.stream_host_referrer_hits, counts_sql.STREAM_HOST_REFERRER_HITS),
        (counts.stream_sessions, counts_sql.STREAM_SESSIONS),
    ],
    ids=query_name,
)
def test_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)
