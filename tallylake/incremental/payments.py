"""Upsert late-arriving, resent and corrected payments, and recompute the affected months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, struct, when

from tallylake import workspace
from tallylake.functions.dates import year_month
from tallylake.lake import Lake
from tallylake.model import PAYMENTS
from tallylake.quality.payments import (
    DELIVERY_ORDER,
    get_latest_payments,
    cast_payments,
)
from tallylake.reports.standard import monthly_payments
from tallylake.sources import files
from tallylake.sources.partitioned import PartitionedTable

_REPORT_TABLE = "monthly_payments"
_RESENDS_TABLE = "payment_resends"
_PRIMARY_KEY = list(PAYMENTS.primary_key)


def to_initial_payments(payments: DataFrame) -> DataFrame:
    """Cast source payments to the delivery schema, with null metadata so they sort as oldest."""
    return payments.select(
        *(col(field.name).cast(field.dataType) for field in PAYMENTS.curated_schema),
        lit(None).cast("timestamp").alias("landed_at"),
        lit(None).cast("long").alias("record_id"),
    )


class PaymentLedger:
    """The curated ``payment_ledger`` table, partitioned by month, and its derived monthly report.

    Each row stores its delivery metadata, so merges are idempotent and can run out of order
    without an older record overwriting a correction. A resend with unchanged values rewrites no
    partition: it is appended to ``payment_resends``, where it still supersedes older records.
    """

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.payments = PartitionedTable(lake.curated, "payment_ledger", "year_month")
        self._stale_months_file = f"{lake.state('payment_ledger')}/stale_months"

    def create(self, payments: DataFrame) -> None:
        """Initialize the ledger and report from a payments snapshot, replacing existing data."""
        initial_payments = _with_month(to_initial_payments(payments))
        self.lake.curated.overwrite(_RESENDS_TABLE, initial_payments.limit(0))
        self.payments.create(initial_payments)
        self.lake.presentation.overwrite(
            _REPORT_TABLE, monthly_payments(self.payments.read())
        )

    def report(self) -> DataFrame:
        """Read the stored report of payment counts and totals per month."""
        return self.lake.presentation.read(_REPORT_TABLE)

    def merge(self, raw_records: DataFrame, delivery: str) -> None:
        """Upsert the valid records of a delivery, and quarantine the rest under its name."""
        typed_records = cast_payments(raw_records)
        invalid_records = typed_records.filter(
            " OR ".join(f"{name} IS NULL" for name in PAYMENTS.columns)
        )
        self._quarantine(
            invalid_records.select("record_id", "landed.*", "landed_at"), delivery
        )

        valid_records = _with_month(
            typed_records.drop("landed").dropna(subset=PAYMENTS.columns)
        )
        spark = self.lake.spark
        with workspace.temporary_folder(spark) as temp_dir:
            is_changed = expr(
                "(new.paymentdate, new.amount) != (old.paymentdate, old.amount)"
            )
            # A date correction can move a payment to another partition, affecting both months.
            updates, metrics = workspace.store(
                self._winners(
                    workspace.store(
                        get_latest_payments(valid_records), f"{temp_dir}/delivered"
                    )[0]
                ),
                f"{temp_dir}/winners",
                entered=collect_set(when(is_changed, col("new.year_month"))),
                left=collect_set(when(is_changed, col("old.year_month"))),
            )
            affected_months = {*metrics["entered"], *metrics["left"]}

            # Save these first: after the merge, a restart could not recover a payment's old month.
            stale_months = affected_months | set(
                files.read_text(spark, self._stale_months_file).split()
            )
            files.write_text(spark, self._stale_months_file, " ".join(stale_months))
            self.payments.merge(
                updates.filter(is_changed).select(*_PRIMARY_KEY, "new.*"),
                _PRIMARY_KEY,
                affected_months,
            )
            if not (
                resends := updates.filter(~is_changed).select(*_PRIMARY_KEY, "new.*")
            ).isEmpty():
                self.lake.curated.append(_RESENDS_TABLE, resends)
        self._restate(stale_months)
        files.write_text(spark, self._stale_months_file)

    def _winners(self, incoming: DataFrame) -> DataFrame:
        """Return each incoming version (``new``) that supersedes the stored one (``old``), if any.

        The ledger is scanned once and filtered to the incoming keys with a semi join.
        """
        self.lake.curated.restore(_RESENDS_TABLE)
        stored = self.payments.read().unionByName(
            self.lake.curated.table(_RESENDS_TABLE)
        )
        version = struct(*DELIVERY_ORDER, "paymentdate", "amount", "year_month")
        by_key = stored.join(incoming, _PRIMARY_KEY, "left_semi").groupBy(*_PRIMARY_KEY)
        latest_stored = by_key.agg(F.max(version).alias("old"))
        joined = incoming.select(*_PRIMARY_KEY, version.alias("new")).join(
            latest_stored, _PRIMARY_KEY, "left"
        )
        return joined.filter("old IS NULL OR new > old")

    def _quarantine(self, records: DataFrame, delivery: str) -> None:
        table = PartitionedTable(self.lake.quarantine, "late_payments", "delivery")
        table.replace([delivery], records.withColumn("delivery", lit(delivery)))

    def _restate(self, months: set[str]) -> None:
        zone = self.lake.presentation
        if not zone.is_complete(_REPORT_TABLE):
            zone.overwrite(_REPORT_TABLE, monthly_payments(self.payments.read()))
        elif months:
            unaffected = self.report().filter(
                ~_to_partition_value(col("year_month")).isin(list(months))
            )
            updated_report = unaffected.unionByName(
                monthly_payments(self.payments.read(months))
            )
            zone.overwrite(_REPORT_TABLE, updated_report)


def compare_monthly_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two versions of the monthly report, filling missing months with zeros."""
    before_renamed = before.toDF("year_month", "payments_before", "revenue_before")
    after_renamed = after.toDF("year_month", "payments_after", "revenue_after")
    joined = before_renamed.join(after_renamed, "year_month", "full").fillna(0)
    return joined.select(
        "year_month",
        "payments_before",
        "payments_after",
        "revenue_before",
        "revenue_after",
    )


def _with_month(payments: DataFrame) -> DataFrame:
    return payments.withColumn(
        "year_month", _to_partition_value(year_month("paymentdate"))
    )


def _to_partition_value(month: Column) -> Column:
    return coalesce(month, lit("undated"))
