"""Tests for failure recovery when archiving dormant customers."""

from __future__ import annotations

import pytest

from tallylake.plans import inventory, queries
from tallylake.plans.archive import ARCHIVED_TABLES, archive_dormant
from tallylake.sources.catalog import Zone
from tallylake.sources.dataset import source_reader
from tests.support import assert_matches_definition, get_file_mtimes, supplied


def test_archive_recovers_from_two_failures_without_data_loss_or_duplicates(
    spark, lake, monkeypatch
):
    data_dir = supplied("sf0.001")
    for table in ARCHIVED_TABLES:
        lake.curated.overwrite(table.name, source_reader(spark, data_dir)(table.name))
    initial_mtimes = get_file_mtimes(lake.curated.folder)
    original_overwrite = Zone.overwrite

    def archive_with_failure(failing_zone: Zone) -> None:
        def overwrite_or_fail(zone: Zone, table: str, *args):
            if zone is failing_zone and table == "orderdetails":
                raise RuntimeError("power cut")
            return original_overwrite(zone, table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="power cut"
        ):
            patch.setattr(Zone, "overwrite", overwrite_or_fail)
            archive_dormant(lake, queries.DORMANT_SINCE)

    archive_with_failure(lake.archive)
    assert get_file_mtimes(lake.curated.folder) == initial_mtimes
    archive_with_failure(lake.curated)
    archive_dormant(lake, queries.DORMANT_SINCE)
    completed_mtimes = get_file_mtimes(lake.curated.folder)
    archive_dormant(lake, queries.DORMANT_SINCE)

    assert get_file_mtimes(lake.curated.folder) == completed_mtimes
    assert not lake.archive.table("orderdetails").isEmpty()
    summary_df = inventory.summarize_archived_tables(lake)
    assert_matches_definition(summary_df, queries.archive_dormant_customers, data_dir)
