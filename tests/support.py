"""Helpers for building small inputs and for comparing Spark's results with DuckDB's."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.definitions import definition
from tallylake.sources.dataset import SCHEMAS

# Disable automatic broadcast joins and partition coalescing so small inputs get large-table plans.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def supplied(name: str) -> str:
    """Return the path to a supplied test dataset, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def arrow_table(schema: StructType | str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Dicts may omit columns."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def bag(rows: DataFrame) -> Counter:
    """Collect rows into a multiset of tuples, with timezone-aware timestamps."""
    return Counter(to_tuples(rows.toArrow()))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Map the relative path of each non-hidden file under a directory to its modification time."""
    root = Path(str(directory).removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("[!._]*")
        if path.is_file()
    }


def physical_plan(rows: DataFrame, mode: str = "formatted") -> str:
    """Return the ``explain`` output directly, since capturing stdout is not thread-safe."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), mode
    )


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect ``read``, ``shuffled`` and ``wrote`` row counts for a short block, on exit."""
    scala_context = spark.sparkContext._jsc.sc()

    def list_stages() -> list:
        scala_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = scala_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return [stages.apply(index) for index in range(stages.size())]

    last_stage_id = max((stage.stageId() for stage in list_stages()), default=-1)
    metrics = Counter()
    yield metrics
    for stage in list_stages():
        if stage.stageId() > last_stage_id:
            metrics.update(
                shuffled=stage.shuffleWriteRecords(), wrote=stage.outputRecords()
            )
            metrics.update(read=stage.inputRecords())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).to_view(name)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order, with a float tolerance."""

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        doubles = [value for value in row if isinstance(value, float)]
        return [
            (value is None, value) for value in row if not isinstance(value, float)
        ], doubles

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
        return a == b

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} != {get_dtypes(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    sorted_rows = [
        sorted(to_tuples(table), key=sort_key) for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_definition(result_df: DataFrame, query, data_dir: str) -> None:
    """Assert that ``result_df`` matches DuckDB's result for the SQL definition of ``query``."""
    assert_same_table(
        result_df.toArrow(),
        connect_duckdb(data_dir).sql(definition(query)).to_arrow_table(),
    )
