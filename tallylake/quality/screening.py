"""Validate delivered records against the source database's constraints and quarantine failures.

Curation keeps every record, so its tables can contain duplicate keys and orphans. Validated tables
contain neither, so joins between them do not fan out or drop rows. They are stored as
``screened_<table>``.
"""

from __future__ import annotations

from collections.abc import Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tallylake import workspace
from tallylake.concurrency import for_each
from tallylake.lake import Lake
from tallylake.model import TABLES, TABLES_BY_NAME, Field, Table
from tallylake.operators.hierarchy import BROKEN, resolve_roots
from tallylake.operators.joins import HotKeys, join_dimension
from tallylake.operators.schema import (
    Coercion,
    Lineage,
    enforce_schema,
    add_lineage_columns,
)
from tallylake.operators.summary import union_all
from tallylake.operators.versions import get_latest_per_key
from tallylake.sources.deliveries import RECORD_ID, ChunkedDeliveries, sorted_by_table

ACCEPTED = "accepted"
SUPERSEDED = "superseded"


def validated_table_name(table: Table) -> str:
    """Return the validation output's table name, used in both the curated and quarantine zones."""
    return f"screened_{table.name}"


def cast_records(
    raw_df: DataFrame, table: Table, id_columns: Sequence[str]
) -> DataFrame:
    """Cast records, nulling invalid values and keeping the raw strings in the ``landed`` struct."""
    return enforce_schema(
        raw_df.withColumn("landed", struct(*table.columns)),
        table.curated_schema,
        Coercion(keep_null_numbers=True),
        keep=["landed_at", *id_columns, "landed"],
    )


def curate_or_quarantine(
    lake: Lake,
    table: Table,
    checked_df: DataFrame,
    id_columns: Sequence[str],
    lineage: Lineage,
) -> None:
    """Curate the latest record with no ``failure`` for each key, and quarantine all others.

    Any record missing from the curated table is quarantined with its raw values, so every record
    ends up in exactly one of the two zones.
    """
    name = validated_table_name(table)
    order_columns = ["landed_at", *id_columns]
    with workspace.temporary_folder(lake.spark) as folder:
        checked_df, _ = workspace.store(checked_df, folder)
        valid_df = checked_df.filter(isnull("failure")).select(
            *order_columns, *table.columns
        )
        latest_df = get_latest_per_key(valid_df, table.primary_key, order_columns)
        accepted_df = lake.curated.overwrite(
            name, add_lineage_columns(latest_df, lineage)
        )

        rejected_df = checked_df.join(accepted_df, list(id_columns), "left_anti")
        verdict = coalesce("failure", lit(SUPERSEDED)).alias("verdict")
        quarantine_df = rejected_df.select(
            *id_columns, "landed.*", "landed_at", verdict
        )
        lake.quarantine.overwrite(name, quarantine_df)


def read_validation_results(
    lake: Lake, table: Table, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the ``verdict`` for each record of ``table`` from the curated and quarantine zones."""
    name = validated_table_name(table)
    accepted_df = lake.curated.table(name).select(
        *id_columns, lit(ACCEPTED).alias("verdict")
    )
    return accepted_df.unionByName(
        lake.quarantine.table(name).select(*id_columns, "verdict")
    )


def validate_deliveries(
    lake: Lake, deliveries: DataFrame, lineage: Lineage
) -> DataFrame:
    """Validate all eight tables' files, parents first, and count records by table and ``verdict``.

    A record fails as ``bad_<column>`` on the first column that violates a constraint, and otherwise
    as ``unknown_<column>`` on the first non-null foreign key whose parent was not accepted.
    Rejections cascade: rejecting a manager also rejects the reps under them, their customers, those
    customers' orders and the order lines. A column missing from a file is treated as null.
    """
    sorter = TopologicalSorter(
        {t.name: [f.parent for f in _foreign_keys_to_other_tables(t)] for t in TABLES}
    )
    sorter.prepare()
    with sorted_by_table(deliveries) as files:
        while ready := sorter.get_ready():
            tables = [TABLES_BY_NAME[name] for name in ready]
            for_each(
                lake.spark,
                tables,
                lambda table: _validate_table(lake, files, table, lineage),
            )
            sorter.done(*ready)

    results_df = union_all(
        read_validation_results(lake, t).withColumn("table_name", lit(t.name))
        for t in TABLES
    )
    return results_df.groupBy("table_name", "verdict").agg(
        count("*").alias("record_count")
    )


def _validate_table(
    lake: Lake, files: ChunkedDeliveries, table: Table, lineage: Lineage
) -> None:
    typed_df = cast_records(
        files.table_records(table, include_rejected=True), table, RECORD_ID
    )
    with workspace.temporary_folder(lake.spark) as folder:
        typed_df, _ = workspace.store(typed_df, f"{folder}/typed")
        failures = [
            when(~_satisfies_constraints(field), f"bad_{field.name}")
            for field in table.fields
        ]
        joined_df, hot_keys = typed_df, HotKeys(
            typed_df, *(fk.name for fk in _foreign_keys_to_other_tables(table))
        )
        for fk in _foreign_keys_to_other_tables(table):
            parent = TABLES_BY_NAME[fk.parent]
            parent_keys = lake.curated.table(validated_table_name(parent)).select(
                *parent.primary_key
            )
            lookup_df = parent_keys.toDF(fk.name).withColumn(
                f"_has_{fk.parent}", lit(True)
            )
            joined_df = join_dimension(
                joined_df, lookup_df, fk.name, "left", skewed_like=hot_keys
            )
            is_orphan = isnotnull(fk.name) & isnull(f"_has_{fk.parent}")
            failures.append(when(is_orphan, f"unknown_{fk.name}"))
        checked_df = joined_df.select(
            *typed_df.columns, coalesce(*failures).alias("failure")
        )
        for fk in table.fields:
            if fk.parent == table.name:
                checked_df = _reject_transitive_orphans(
                    checked_df, table, fk, f"{folder}/{fk.name}"
                )
        curate_or_quarantine(lake, table, checked_df, RECORD_ID, lineage)


def _reject_transitive_orphans(
    checked_df: DataFrame, table: Table, fk: Field, folder: str
) -> DataFrame:
    """Reject records whose self-referencing foreign key leads to a missing ancestor at any depth.

    Only the latest valid record per key is checked, so earlier ones are superseded even if it is
    rejected. Cycles and self-loops have no missing parents, so they are kept.
    """
    [key] = table.primary_key
    valid_df = checked_df.filter(isnull("failure")).select(
        key, fk.name, "landed_at", *RECORD_ID
    )
    latest_df, _ = workspace.store(
        get_latest_per_key(valid_df, [key], ["landed_at", *RECORD_ID]), folder
    )
    roots_df = resolve_roots(latest_df.select(key, fk.name).toDF("node", "parent"))
    path_status_df = latest_df.join(roots_df, col(key) == col("node")).select(
        *RECORD_ID, "ending"
    )
    path_status = col("ending")
    verdict = when(path_status.isNull(), SUPERSEDED).when(
        path_status == BROKEN, f"unknown_{fk.name}"
    )
    joined_df = checked_df.join(path_status_df, list(RECORD_ID), "left")
    return joined_df.withColumn("failure", coalesce("failure", verdict)).drop("ending")


def _foreign_keys_to_other_tables(table: Table) -> list[Field]:
    return [field for field in table.fields if field.parent not in (None, table.name)]


def _satisfies_constraints(field: Field) -> Column:
    value = col(field.name)
    if field.kind.bounds:
        is_valid = value.try_cast("long").between(*field.kind.bounds).eqNullSafe(True)
    elif field.max_length:
        is_valid = length(value) <= field.max_length
    else:
        is_valid = value.isNotNull()
    return when(col("landed")[field.name].isNull(), field.nullable).otherwise(is_valid)
