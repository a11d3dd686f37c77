"""Tests for analyses on curated tables, which store money as doubles and have lineage columns."""

from __future__ import annotations

import pytest

from tallylake import Coercion, Lake
from tallylake.definitions import definition
from tallylake.model import ORDER_DETAILS, ORDERS, PAYMENTS, PRODUCTS, TABLES
from tallylake.models.queries import HOLDOUT_START_DATE
from tallylake.plans.analyze import ANALYSES, build_analysis, publish_analyses
from tallylake.plans.curate import CurationRun
from tallylake.registry import all_queries
from tallylake.sources.dataset import source_reader
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_definition,
    physical_plan,
    settings,
    supplied,
)

QUERIES = all_queries()


@pytest.fixture(scope="module")
def analysed(spark, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("analysed")), name="analysed")
    curation = CurationRun(lake, coercion=Coercion(keep_null_numbers=True))
    for table in TABLES:
        curation.curate_rows(
            table, source_reader(spark, supplied("sf0.001"))(table.name)
        )
    publish_analyses(lake, list(ANALYSES), HOLDOUT_START_DATE)
    return lake


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_results_match_for_curated_and_source_tables(analysed, name):
    published_df = analysed.presentation.table(name)
    if name in QUERIES and definition(QUERIES[name]):
        assert_matches_definition(published_df, QUERIES[name], supplied("sf0.001"))
    else:
        assert not published_df.isEmpty()


def test_bucketed_orders_join_order_details_without_shuffle(spark, lake):
    data_dir = supplied("sf0.001")

    def detect_order_key_shuffles(
        buckets: int | None, rebuild_catalog: bool = False
    ) -> set[bool]:
        curation = CurationRun(lake, order_buckets=buckets)
        for table in (ORDERS, ORDER_DETAILS, PAYMENTS, PRODUCTS):
            curation.curate_rows(table, source_reader(spark, data_dir)(table.name))
        if rebuild_catalog:
            spark.sql(f"DROP DATABASE {lake.curated.database} CASCADE")
            lake.restore_catalog()

        plans = []
        for name in ("receivables_aging", "product_line_margin"):
            result_df = build_analysis(name, lake.curated.table, HOLDOUT_START_DATE)
            plans.append(physical_plan(result_df))
            assert_matches_definition(result_df, QUERIES[name], data_dir)
        return {"hashpartitioning(ordernumber" in plan for plan in plans}

    with settings(spark, LARGE_DATA_SETTINGS):
        assert detect_order_key_shuffles(buckets=3) == {False}
        assert detect_order_key_shuffles(buckets=4, rebuild_catalog=True) == {False}
        assert detect_order_key_shuffles(buckets=None) == {True}
