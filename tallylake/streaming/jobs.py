"""Registry of streaming jobs, connecting each to its input feed and curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylake.lake import Lake
from tallylake.model import CUSTOMERS, PAYMENTS, TABLES
from tallylake.sources.dataset import stream_table
from tallylake.streaming import curation, orders, payments

_CURATION_JOBS = {curation.streamed_table_name(table): table for table in TABLES}

# Each job is named after its output table.
JOBS = (
    payments.MONTHLY_REVENUE,
    payments.SALES_BY_COUNTRY,
    payments.LIFETIME_VALUE,
    payments.LANDING_MONITOR,
    orders.FULFILLMENT,
    orders.UNPAID_SHIPMENTS,
    *_CURATION_JOBS,
)


def start_job(
    lake: Lake, job: str, feed: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start one of ``JOBS`` on ``feed``, a dataset folder whose tables receive new files."""

    def read_stream(table: str) -> DataFrame:
        return stream_table(lake.spark, feed, table)

    match job:
        case payments.MONTHLY_REVENUE:
            return [
                payments.track_monthly_revenue(
                    lake, read_stream("landing_payments"), every
                )
            ]
        case payments.SALES_BY_COUNTRY:
            inputs = read_stream("landing_payments"), lake.curated.read(CUSTOMERS.name)
            return [payments.track_sales_by_country(lake, *inputs, every)]
        case payments.LIFETIME_VALUE:
            inputs = lake.curated.read(PAYMENTS.name), read_stream("landing_payments")
            return [payments.track_lifetime_value(lake, *inputs, every=every)]
        case payments.LANDING_MONITOR:
            return [
                payments.monitor_landing(
                    lake, read_stream("landing_payments"), every=every
                )
            ]
        case orders.FULFILLMENT:
            return [
                orders.track_fulfillment(lake, read_stream("order_loads"), every=every)
            ]
        case orders.UNPAID_SHIPMENTS:
            inputs = read_stream("src_orders"), read_stream("src_payments")
            return [orders.flag_unpaid_shipments(lake, *inputs, every=every)]
    return curation.curate_deliveries(
        lake, read_stream("landing_files"), _CURATION_JOBS[job], every=every
    )
