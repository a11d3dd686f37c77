"""Tests for schema enforcement, lineage columns and aggregation of curated amounts."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tallylake import Coercion, Lineage
from tallylake.functions.money import merge_money_sums, sum_money, total
from tallylake.model import PAYMENTS
from tallylake.operators.schema import (
    MissingColumnsError,
    enforce_schema,
    add_lineage_columns,
)
from tests.support import bag, create_df, physical_plan, settings

NOON = datetime(2025, 4, 1, 12, tzinfo=timezone.utc)


@pytest.fixture
def landed(spark):
    # The malformed values in the second row are synthetic.
    return create_df(
        spark,
        "Amount string, note string, paymentDate string, checkNumber string, customerNumber string",
        [
            ("12.5", "extra", "2003-01-06 10:11:12", " A1 ", "1370.0"),
            ("NaN", None, "6.1.03", None, "x"),
        ],
    )


@pytest.mark.parametrize(
    "coercion, sound, junk",
    [
        (Coercion(), " A1 ", (0, None, None, 0.0)),
        (Coercion(keep_null_numbers=True), " A1 ", (None, None, None, None)),
        (Coercion(null_string="None", trim_strings=True), "A1", (0, "None", None, 0.0)),
        (Coercion(date_formats=("d.M.yy",)), " A1 ", (0, None, date(2003, 1, 6), 0.0)),
    ],
)
def test_columns_are_resolved_by_name_and_cast(landed, coercion, sound, junk):
    typed_df = enforce_schema(landed, PAYMENTS.curated_schema, coercion)

    assert typed_df.schema.simpleString() == PAYMENTS.curated_schema.simpleString()
    assert bag(typed_df) == {(1370, sound, date(2003, 1, 6), 12.5): 1, junk: 1}
    assert "Exchange" not in physical_plan(typed_df)


def test_error_lists_missing_columns(landed):
    with pytest.raises(MissingColumnsError) as exc_info:
        enforce_schema(landed.drop("Amount", "checkNumber"), PAYMENTS.curated_schema)
    assert exc_info.value.columns == ["checknumber", "amount"]


def test_integer_overflow_is_coerced_to_zero(spark):
    df = create_df(spark, "n string", [("2147483647",), ("2147483648",)])
    assert set(bag(enforce_schema(df, StructType.fromDDL("n int")))) == {
        (2**31 - 1,),
        (0,),
    }


def test_typed_input_is_cast_and_other_types_pass_through(spark):
    df = create_df(
        spark,
        "a decimal(10,2), t timestamp, b boolean",
        [(Decimal("1.10"), NOON, True)],
    )
    schema = StructType.fromDDL("a double, t timestamp, b boolean")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert bag(enforce_schema(df, schema)) == {(1.1, NOON, True): 1}


def test_lineage_adds_constant_timestamp_and_source(landed):
    lineage_df = add_lineage_columns(landed, Lineage(NOON, "shop"))

    assert lineage_df.columns == [*landed.columns, "ingest_ts", "source"]
    assert bag(lineage_df.select("ingest_ts", "source")) == {(NOON, "shop"): 2}
    with pytest.raises(ValueError, match="time zone"):
        Lineage(NOON.replace(tzinfo=None))


@pytest.mark.parametrize(
    "amounts, expected",
    [
        ([0.1] * 1000 + [99_999_999.99, -99_999_999.99], 100.0),
        ([0.1, 0.2, -0.3], 0.0),
        ([0.004, 0.004], pytest.approx(0.008)),
        ([1e300, 5.0], 1e300),
        ([None], None),
    ],
)
def test_money_sums_are_exact_in_cents_and_preserve_other_amounts(
    spark, amounts, expected
):
    df = create_df(
        spark, "part int, amount double", [(i % 7, a) for i, a in enumerate(amounts)]
    )
    partial_sums = df.groupBy("part").agg(sum_money("amount").alias("sum"))
    assert partial_sums.agg(total(merge_money_sums("sum"))).first()[0] == expected
