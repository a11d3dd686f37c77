"""Run Python on executors over Arrow batches, converting rows in small chunks to limit memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path
from threading import Lock
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallylake.sources import files
from tallylake.workspace import get_checkpoint_dir

_LIBRARY = Path(__file__).parents[1]
_ARROW_BATCH_SIZE = 512

_ship_lock = Lock()
_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without having it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        # A package running from an archive was already submitted with the job.
        if sc.applicationId in _shipped_to or not _LIBRARY.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _LIBRARY.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_LIBRARY.parent)), source.read_bytes()
                )
        with files.temporary_folder(
            spark, get_checkpoint_dir(spark), until_exit=True
        ) as temp_dir:
            uri = files.qualify_uri(
                spark, f"{temp_dir}/{_LIBRARY.name}-{uuid4().hex}.zip"
            )
            files.write_bytes(spark, uri, buffer.getvalue())
        sc.addPyFile(uri)
        _shipped_to.add(sc.applicationId)


def apply_row_udf(
    spark: SparkSession,
    func: Callable[..., Any],
    return_type: str,
    *columns: Column | str,
) -> Column:
    """Apply ``func(*values)`` to each row as an Arrow UDF.

    Only ``columns`` are serialised to Python. Tuple results are converted to structs.
    """
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = (func(*row) for row in iter_arrow_rows(arrays))
        return pa.chunked_array(
            list(_iter_arrow_arrays(results, arrow_type)), arrow_type
        ).combine_chunks()

    # The UDF is deterministic, but marking it otherwise stops Spark re-evaluating it in a filter.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(*columns)


def map_partitions(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition of ``df`` through ``transform`` as tuples, preserving row order."""
    ship_library(df.sparkSession)
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            row for batch in batches for row in iter_arrow_rows(batch.columns)
        )
        return map(
            pa.RecordBatch.from_struct_array, _iter_arrow_arrays(results, arrow_type)
        )

    return df.mapInArrow(process_partition, schema)


def iter_arrow_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    """Yield Python row tuples from Arrow columns.

    Lists of primitives become NumPy arrays, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    columns = list(columns)
    for offset in range(0, len(columns[0]), _ARROW_BATCH_SIZE):
        yield from zip(
            *(
                _to_python_values(column.slice(offset, _ARROW_BATCH_SIZE))
                for column in columns
            )
        )


def _to_python_values(column: pa.Array) -> Iterable:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    if pa.types.is_integer(column.type) and not column.null_count:
        return column.to_numpy().tolist()
    try:
        return column.to_pylist()
    except UnicodeDecodeError:
        raw_values = column.cast(pa.large_binary()).to_pylist()
        return [
            None if value is None else value.decode(errors="replace")
            for value in raw_values
        ]


def _iter_arrow_arrays(values: Iterable, arrow_type: pa.DataType) -> Iterator[pa.Array]:
    values = iter(values)
    while batch := list(islice(values, _ARROW_BATCH_SIZE)):
        yield pa.array(batch, arrow_type)
