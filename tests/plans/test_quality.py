import pytest

from tallyhouse.errors import DataQualityError
from tallyhouse.plans import quality, quality_sql
from tests.support import assert_matches_sql, query_name


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (quality.key_violations, quality_sql.KEY_VIOLATIONS),
        (quality.schema_violations, quality_sql.SCHEMA_VIOLATIONS),
        (quality.domain_violations, quality_sql.DOMAIN_VIOLATIONS),
    ],
    ids=query_name,
)
def test_matches_sql(result, statement, data_dir):
    assert_matches_sql(result, statement, data_dir)


def test_strict_mode_error_lists_invalid_columns(spark, sample_dir, empty_dir):
    assert quality.schema_violations(spark, empty_dir, strict=True).count() == 10
    with pytest.raises(DataQualityError, match="event_time.*draft_number"):
        quality.schema_violations(spark, sample_dir, strict=True)
