import pytest
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.inputs import read_table
from tests.support import collect_rows

# The malformed records are synthetic test data.
MALFORMED_CSV = """url,referrer,user_id,device_id,host,event_time
/,,1,,a,2023-01-01 10:00:00
/,,one,1.5,a,2023-01-01 10:00:00
,,1,2,"",2023-02-30 10:00:00
/,,1,2,a
/,,1,2,a,2023-01-01 10:00:00,surplus
"""


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("csv", "events", "quarantine")]


@pytest.fixture
def damaged(tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "events.csv").write_text(MALFORMED_CSV)


def test_schema_inference_is_opt_in(spark, frame, folders):
    write_csv(frame("n int, name string", [(1, "a")]), folders[0])
    assert read_csv(spark, folders[0]).dtypes == [("n", "string"), ("name", "string")]
    assert collect_rows(read_table(spark, f"csv:{folders[0]}")) == [(1, "a")]
