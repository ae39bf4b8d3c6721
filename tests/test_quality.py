"""Tests for consistency between data quality audits."""

import pytest

from starloom.quality.jobs import inventory_snapshot_diff, lookback_coverage


def test_lookback_covers_missed_changes_except_hard_deletes(spark, source_dir):
    missed_changes = (
        inventory_snapshot_diff(spark, source_dir).filter("missed").collect()
    )
    removed_count = sum(row.change_type == "removed" for row in missed_changes)
    coverage = (
        lookback_coverage(spark, source_dir)
        .filter("table_name = 'inventory'")
        .collect()
    )

    assert sum(row.changes for row in coverage) == len(missed_changes)
    assert [
        (row.changes, row.share_caught) for row in coverage if row.lookback_days is None
    ] == [(removed_count, None)]
    assert max(row.share_caught or 0 for row in coverage) == pytest.approx(
        1 - removed_count / len(missed_changes)
    )
