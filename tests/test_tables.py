"""Tests for catalog tables and partitioned table updates."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from tallylake import Lake
from tallylake.operators.versions import get_latest_per_key
from tallylake.sources import files
from tallylake.sources.partitioned import IdRanges, KeyedTable, PartitionedTable
from tests.support import (
    LARGE_DATA_SETTINGS,
    bag,
    get_file_mtimes,
    create_df,
    physical_plan,
    settings,
    work_done,
)


def test_overwrite_replaces_rows_and_definition(spark, tmp_path):
    zone = Lake(spark, str(tmp_path / "Côte d'Ulm"), name="oddly_placed").curated
    zone.overwrite("t", create_df(spark, "a int", [(1,), (2,)]))
    zone.overwrite("t", create_df(spark, "b string, c int", [("x", 3)]), hidden=["c"])

    assert bag(zone.sql("SELECT * FROM t")) == {("x",): 1}
    assert bag(zone.read("t")) == {("x", 3): 1}
    assert all(
        name.endswith(".snappy.parquet") for name in get_file_mtimes(zone.path("t"))
    )
    assert spark.catalog.currentDatabase() == "default"


def test_overwrite_with_same_schema_preserves_catalog_entry(spark, tmp_path):
    zone = Lake(spark, str(tmp_path / "Côte d'Ulm"), name="commented").curated
    zone.overwrite("t", spark.range(3))
    zone.sql("COMMENT ON TABLE t IS 'kept'")

    assert zone.overwrite("t", spark.range(5)).count() == 5
    assert spark.catalog.getTable(zone.qualified_name("t")).description == "kept"

    relocated_zone = Lake(spark, str(tmp_path / "elsewhere"), name="commented").curated
    assert relocated_zone.overwrite("t", spark.range(7)).count() == 7


def test_dropped_database_is_restored_from_stored_definitions(spark, lake):
    df = create_df(spark, "a int, secret int, part string", [(1, 2, "007")])
    lake.presentation.overwrite("t", df, partition_by=["part"], hidden=["secret"])
    spark.sql(f"DROP DATABASE {lake.presentation.database} CASCADE")
    lake.restore_catalog()

    assert bag(lake.presentation.table("t")) == {(1, "007"): 1}


@pytest.mark.parametrize("value", ["id", "0"], ids=["different rows", "copies"])
def test_skewed_partition_is_split_across_writers_without_excess_files(
    spark, lake, value
):
    skewed_df = spark.range(60_000, numPartitions=16).selectExpr(
        f"{value} AS value", "if(id % 3 = 0, 0, id % 40) AS day"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        stored_df = lake.curated.overwrite("t", skewed_df, partition_by=["day"])

    rows_per_file = bag(stored_df.select(input_file_name()))
    assert rows_per_file.total() == 60_000
    assert max(rows_per_file.values()) < 12_000 and len(rows_per_file) < 40 + 8


def test_drop_table_preserves_data_files(spark, lake):
    lake.presentation.overwrite("t", spark.range(3))
    lake.presentation.sql("DROP TABLE t")

    assert not lake.presentation.is_declared("t")
    assert lake.presentation.read("t").count() == 3


def test_overwrite_does_not_drop_managed_table_with_same_name(spark, lake):
    lake.curated.create_database()
    spark.range(3).write.saveAsTable(lake.curated.qualified_name("t"))
    with pytest.raises(ValueError, match="not an external table"):
        lake.curated.overwrite("t", spark.range(1))
    assert lake.curated.table("t").count() == 3


@pytest.mark.parametrize("partition_by", [[], ["a"]])
@pytest.mark.parametrize("forgotten", [False, True])
def test_append_evolves_schema_and_preserves_existing_files(
    spark, lake, partition_by, forgotten
):
    zone = lake.curated
    zone.append("t", create_df(spark, "a int, b string", [(1, "old")]), partition_by)
    mtimes_before = get_file_mtimes(zone.path("t"))
    if forgotten:
        zone.drop("t")
    table = zone.append(
        "t", create_df(spark, "c double, a int", [(0.5, 2)]), partition_by
    )

    assert set(bag(table.select("a", "b", "c"))) == {(1, "old", None), (2, None, 0.5)}
    assert mtimes_before.items() <= get_file_mtimes(zone.path("t")).items()


@pytest.fixture
def months(spark, lake) -> PartitionedTable:
    table = PartitionedTable(lake.curated, "t", "month")
    table.create(
        create_df(
            spark, "n int, month string", [(1, "01"), (2, "02"), (3, "03"), (4, "03")]
        )
    )
    return table


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_overwrites_clears_and_adds_only_specified_partitions(
    spark, months, session_mode
):
    mtimes_before = get_file_mtimes(f"{months.path}/month=01")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}):
        df = create_df(spark, "n int, month string", [(9, "02"), (8, "04")])
        months.replace(["02", "03", "04"], df)

    assert set(bag(months.read())) == {(1, "01"), (9, "02"), (8, "04")}
    assert set(bag(spark.read.parquet(months.path).select("n"))) == {(1,), (9,), (8,)}
    assert get_file_mtimes(f"{months.path}/month=01") == mtimes_before
    assert get_file_mtimes(f"{months.path}/_staged") == {}
    assert "PartitionFilters" in physical_plan(months.read(["02"]))


def test_interrupted_partition_swap_is_completed_on_restart(lake, months, monkeypatch):
    def delete_partition_and_fail(*_, **__):
        for name in get_file_mtimes(f"{months.path}/month=03"):
            Path(months.path.removeprefix("file:"), "month=03", name).unlink()
        raise RuntimeError("power cut")

    monkeypatch.setattr(months, "_swap_in", delete_partition_and_fail)
    with pytest.raises(RuntimeError, match="power cut"):
        months.replace(["03"], months.read(["03"]).withColumn("n", col("n") * 10))
    lake.curated.drop("t")

    recovered = PartitionedTable(lake.curated, "t", "month")
    assert bag(recovered.read()) == {
        (1, "01"): 1,
        (2, "02"): 1,
        (30, "03"): 1,
        (40, "03"): 1,
    }


def test_upsert_skips_unaffected_ranges_and_handles_late_or_replayed_batches(
    spark, lake
):
    def create_batch(*rows):
        return create_df(spark, "id long, version int, text string", list(rows))

    def get_latest_records(df):
        return get_latest_per_key(df, ["id"], ["version"])

    table = KeyedTable(
        lake.curated, "t", ["id"], get_latest_records, IdRanges(width=10)
    )
    table.upsert(
        create_batch((1, None, "first"), (11, None, "first"), (12, None, "first"))
    )
    mtimes_before = get_file_mtimes(f"{lake.curated.path('t')}/id_range=0")

    table = KeyedTable(lake.curated, "t", ["id"], get_latest_records, IdRanges(width=3))
    newer_batch = create_batch((11, 2, None), (-15, 2, "new"))
    older_batch = create_batch((11, 1, "late"), (12, 1, "late"))
    for batch in (newer_batch, older_batch, newer_batch, create_batch()):
        table.upsert(batch)

    expected = [(1, None, "first"), (11, 2, None), (12, 1, "late"), (-15, 2, "new")]
    assert bag(table.read()) == dict.fromkeys(expected, 1)
    assert get_file_mtimes(f"{lake.curated.path('t')}/id_range=0") == mtimes_before


def test_upsert_writes_recent_ids_once_and_replay_is_noop(spark, lake):
    def with_version(df, version: int):
        return df.withColumn("version", lit(version))

    table = KeyedTable(
        lake.curated,
        "t",
        ["id"],
        lambda df: get_latest_per_key(df, ["id"], ["version"]),
    )
    table.create(
        with_version(spark.range(100_000).union(spark.range(2**60, 2**60 + 1)), 1)
    )
    mtimes_before = get_file_mtimes(lake.curated.path("t"))
    batch = with_version(spark.range(99_990, 100_010), 2).union(
        with_version(spark.range(10), 0)
    )
    with work_done(spark) as metrics:
        table.upsert(batch)
    mtimes_after = get_file_mtimes(lake.curated.path("t"))
    table.upsert(batch)

    assert 0 < metrics["wrote"] < 1.1 * table.ranges().width < 8_000
    assert (
        len({name.split("/")[0] for name in mtimes_before.keys() - mtimes_after.keys()})
        <= 2
    )
    assert get_file_mtimes(lake.curated.path("t")) == mtimes_after
    assert bag(table.read().select("version")) == {(1,): 99_991, (2,): 20}


def test_range_filter_covers_many_sparse_id_ranges(spark):
    range_by_id = {n: n // 7 for n in [-1, *range(0, 3_000, 30)]}
    range_by_id |= {-(2**63): -(2**16), 2**40: 2**16, 2**63 - 1: 2**16}
    df = create_df(spark, "id long", [(n,) for n in [*range_by_id, 70_000]])
    ranges = IdRanges(7)
    assert dict(df.select("id", ranges.of("id")).collect()) == range_by_id | {
        70_000: 10_000
    }
    assert df.filter(ranges.covering("id", set(range_by_id.values()))).count() == len(
        range_by_id
    )
    assert df.filter(ranges.covering("id", [])).isEmpty()


def test_overwrite_archives_other_run_data_and_recovers_interrupted_swap(
    spark, lake, monkeypatch
):
    zone, original_move = lake.curated, files.move
    spark.range(3).write.parquet(zone.path("t"))

    def fail_between_renames(session, source: str, target: str) -> None:
        if target == zone.path("t"):
            raise RuntimeError("power cut")
        original_move(session, source, target)

    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patched.setattr(files, "move", fail_between_renames)
        zone.overwrite("t", spark.range(5))
    lake.restore_catalog()
    assert zone.table("t").count() == 5

    assert zone.overwrite("t", zone.table("t").limit(4)).count() == 4
    assert spark.read.parquet(f"{zone.folder}/_retired/t/*").count() == 3
