"""Analyze: run analyses and models on the curated tables and publish to the presentation zone."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallylake.analytics import (
    customers,
    facts,
    products,
    receivables,
    revenue,
    sales_force,
    shipping,
    sketches,
)
from tallylake.concurrency import DEFAULT_CONCURRENCY, for_each
from tallylake.lake import Lake
from tallylake.model import MONEY, ORDER_DETAILS, TABLES_BY_NAME, Table
from tallylake.models import (
    customer_value,
    forecast,
    late_shipment,
    recommend,
    segments,
)
from tallylake.operators.constraints import find_key_violations
from tallylake.quality import integrity, payments
from tallylake.quality.screening import validated_table_name
from tallylake.reports import ranking
from tallylake.sources.dataset import TableReader

log = logging.getLogger(__name__)

# Analysis functions, keyed by output table name.
ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "product_ranking": ranking.product_ranking,
    "sales_by_clean_country": revenue.sales_by_clean_country,
    "revenue_trend": revenue.revenue_trend,
    "revenue_bridge": revenue.revenue_bridge,
    "sales_rollup_by_territory": revenue.sales_rollup_by_territory,
    "top_products_by_line_and_year": products.top_products_by_line_and_year,
    "product_abc_classes": products.abc_classes,
    "product_line_margin": products.product_line_margin,
    "price_volume_bridge": products.price_volume_bridge,
    "stock_cover": products.stock_cover,
    "products_bought_together": products.bought_together,
    "discount_response": products.discount_response,
    "customer_rfm_scores": customers.rfm_scores,
    "cohort_lifetime_value": customers.cohort_lifetime_value,
    "duplicate_customer_groups": customers.duplicate_groups,
    "customer_balances": receivables.customer_balances,
    "payment_allocation": receivables.payment_allocation,
    "receivables_aging": receivables.receivables_aging,
    "fulfillment_service_levels": shipping.service_levels,
    "daily_order_backlog": shipping.daily_backlog,
    "sales_rep_performance": sales_force.rep_performance,
    "employee_reporting_chain": sales_force.reporting_chain,
    "manager_sales_rollup": sales_force.team_sales,
    "order_line_fact": facts.order_line_fact,
    "buyer_sketches": sketches.buyer_sketches,
    "approx_order_value_percentiles": sketches.order_value_percentiles,
    "approx_best_sellers": sketches.best_sellers,
    "check_order_consistency": integrity.inconsistent_orders,
    "suspected_double_payments": payments.suspected_double_payments,
    "suspected_mistyped_payments": payments.suspected_mistyped_payments,
    "forecast_monthly_revenue": forecast.forecast_monthly_revenue,
    "predict_late_shipment": late_shipment.predict_late_shipment,
    "predict_customer_value": customer_value.predict_customer_value,
    "customer_segments": segments.customer_segments,
    "recommend_products": recommend.recommend_products,
}

_TABLE_PARAMETERS = {**TABLES_BY_NAME, "order_lines": ORDER_DETAILS}


class TableValidationError(ValueError):
    """Raised for constraint violations in curated tables that would silently corrupt results."""


def build_analysis(name: str, read_table: TableReader, as_of: date) -> DataFrame:
    """Build one analysis, resolving its input tables from its parameter names.

    Models train on data before ``as_of`` and predict from that date onward.
    """
    analysis = ANALYSES[name]
    inputs = {
        p: read_table(t.name).select(*t.columns)
        for p, t in _get_input_tables(name).items()
    }
    if "start" in inspect.signature(analysis).parameters:
        inputs["start"] = as_of
    return analysis(**inputs)


def publish_analyses(
    lake: Lake,
    names: Sequence[str],
    as_of: date,
    screened: bool = False,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> None:
    """Rebuild the named analyses from the curated zone and register them in the catalog.

    The analyses require valid source primary keys and monetary amounts in whole cents. Curated
    deliveries guarantee neither, so the input tables are validated first, and nothing is published
    if validation fails. If ``screened`` is set, the screened tables are read instead.
    """

    def read_table(table: str) -> DataFrame:
        return lake.curated.table(
            validated_table_name(TABLES_BY_NAME[table]) if screened else table
        )

    def publish(name: str) -> None:
        lake.presentation.overwrite(name, build_analysis(name, read_table, as_of))
        log.info("published %s", name)

    lake.curated.restore()
    if not screened:
        tables = {table for name in names for table in _get_input_tables(name).values()}
        results = for_each(
            lake.spark,
            tables,
            lambda t: _find_violations(read_table(t.name), t),
            concurrency,
        )
        if violations := sorted(
            violation for result in results for violation in result
        ):
            raise TableValidationError(
                f"{'; '.join(violations)}; analyze the screened tables instead"
            )
    for_each(lake.spark, dict.fromkeys(names), publish, concurrency)


def _get_input_tables(name: str) -> dict[str, Table]:
    parameters = inspect.signature(ANALYSES[name]).parameters
    return {
        name: table for name, table in _TABLE_PARAMETERS.items() if name in parameters
    }


def _find_violations(df: DataFrame, table: Table) -> list[str]:
    violations = []
    if invalid_key_count := find_key_violations(df, table.primary_key).count():
        violations.append(
            f"{table.name} has {invalid_key_count} repeated or missing keys"
        )
    for name in (field.name for field in table.fields if field.kind == MONEY):
        round_tripped = col(name).try_cast(MONEY.source_type).cast("double")
        if invalid_value_count := df.filter(
            ~round_tripped.eqNullSafe(col(name))
        ).count():
            violations.append(
                f"{table.name}.{name} has {invalid_value_count} values that the source could not hold"
            )
    return violations
