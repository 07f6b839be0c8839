"""Test the tables written by data quality checks. Return values are compared with their SQL definitions elsewhere."""

from orderloom.quality import landing
from orderloom.quality.unreadable import unreadable_value_quarantine
from orderloom.sources.raw import PARSED_COLUMNS, read_raw
from tests.comparing import assert_same_rows


def test_invalid_files_are_quarantined_in_full_with_status(
    spark, warehouse, awkward_dir
):
    statuses = landing.landing_file_check(spark, awkward_dir, warehouse)
    assert {row.status for row in statuses.collect()} == {
        "ok",
        "empty",
        *landing.INVALID_STATUSES,
    }
    invalid_files = statuses.filter(
        statuses.status.isin(*landing.INVALID_STATUSES)
    ).select("file_name", "status")
    expected = read_raw(spark, awkward_dir, "landing_files").join(
        invalid_files, "file_name"
    )
    assert_same_rows(warehouse.table(landing.QUARANTINE_TABLE), expected)


def test_every_row_is_accepted_or_quarantined_with_reasons(
    spark, warehouse, awkward_dir
):
    unreadable_value_quarantine(spark, awkward_dir, warehouse)
    for source in PARSED_COLUMNS:
        quarantined = warehouse.table(f"quarantine_{source}")
        combined = warehouse.table(f"accepted_{source}").union(
            quarantined.drop("unreadable")
        )
        assert_same_rows(combined, read_raw(spark, awkward_dir, f"raw_{source}"))
        for row in quarantined.collect():
            assert row.unreadable and all(
                row[column] == raw_value for column, raw_value in row.unreadable
            )
