"""Helpers for small control files and folder management on any Hadoop-compatible file system."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Bytes per concatenation task. Page-aligned so that no two machines write to the same page.
STRETCH_BYTES = 16 * 1024 * 1024


def _locate(spark: SparkSession, uri: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified ``uri``, so the catalog and writers resolve the same location."""
    system, path = _locate(spark, uri)
    return system.makeQualified(path).toString().rstrip("/")


def exists(spark: SparkSession, uri: str) -> bool:
    system, path = _locate(spark, uri)
    return system.exists(path)


def is_folder(spark: SparkSession, uri: str) -> bool:
    system, path = _locate(spark, uri)
    return system.isDirectory(path)


def has_entries(spark: SparkSession, folder: str) -> bool:
    system, path = _locate(spark, folder)
    return system.exists(path) and system.listStatusIterator(path).hasNext()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder is missing."""
    system, path = _locate(spark, folder)
    if not system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in system.listStatus(path))


def read_text(spark: SparkSession, uri: str) -> str:
    """Return the contents of a control file, or an empty string if the file is missing."""
    system, path = _locate(spark, uri)
    if not system.exists(path):
        return ""
    stream = system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, uri: str, text: str = "") -> None:
    """Create or overwrite a control file, creating parent folders as needed."""
    write_bytes(spark, uri, text.encode("utf-8"))


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    system, path = _locate(spark, uri)
    stream = system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    system, path = _locate(spark, target)
    system.mkdirs(path.getParent())
    if system.exists(path) or not system.rename(_locate(spark, source)[1], path):
        raise OSError(f"cannot rename {source} to {target}")


def concatenate(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate the files ``parts``, in order, into a new file ``target`` in the same folder.

    On a mounted file system, tasks copy byte ranges in parallel. On HDFS, native concat moves the
    blocks without copying data. Other stores fall back to a single-stream copy.
    """
    system, path = _locate(spark, target)
    statuses = (system.getFileStatus(_locate(spark, part)[1]) for part in parts)
    non_empty = [status for status in statuses if status.getLen()]
    sources = [status.getPath() for status in non_empty]
    if non_empty and _is_mounted(system):
        sizes = {
            status.getPath().toUri().getPath(): status.getLen() for status in non_empty
        }
        _copy_byte_ranges(spark, sizes, system.makeQualified(path).toUri().getPath())
        return
    system.create(path, False).close()
    if not _try_native_concat(spark, system, sources, path):
        _copy_as_stream(system, sources, path)


def _is_mounted(system) -> bool:
    return system.getUri().getScheme() == "file"


def _copy_byte_ranges(
    spark: SparkSession, sizes: Mapping[str, int], target: str
) -> None:
    """Copy files into ``target`` in parallel. Offsets are fixed, so task retries are idempotent."""
    chunks, end = defaultdict(list), 0
    for part, size in sizes.items():
        start, end = end, end + size
        for offset in range(start - start % STRETCH_BYTES, end, STRETCH_BYTES):
            segment_start = max(start, offset)
            segment_end = min(end, offset + STRETCH_BYTES)
            chunks[offset].append(
                (part, segment_start - start, segment_end - segment_start)
            )

    # Nested so that it is pickled by value and executors do not need this library installed.
    def copy_chunk(chunk: tuple[int, list[tuple[str, int, int]]]) -> None:
        offset, segments = chunk
        with open(target, "r+b") as target_file:
            target_file.seek(offset)
            for part, position, length in segments:
                with open(part, "rb") as source_file:
                    source_file.seek(position)
                    if target_file.write(source_file.read(length)) != length:
                        raise OSError(f"{part} is shorter than when it was listed")

    with open(target, "xb") as target_file:
        target_file.truncate(end)
    spark.sparkContext.parallelize(list(chunks.items()), len(chunks)).foreach(
        copy_chunk
    )


def _try_native_concat(spark: SparkSession, system, sources: Sequence, target) -> bool:
    """Natively concatenate ``sources`` onto the empty ``target``; return whether it succeeded."""
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    paths = spark.sparkContext._gateway.new_array(path_class, len(sources))
    for index, source in enumerate(sources):
        paths[index] = source
    try:
        system.concat(target, paths)
    except (Py4JJavaError, PySparkException):
        return False
    return True


def _copy_as_stream(system, sources: Sequence, target) -> None:
    with closing(system.create(target, True)) as output_stream:
        for source in sources:
            with closing(system.open(source)) as input_stream:
                input_stream.transferTo(output_stream)


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, until_exit: bool = False
) -> Iterator[str]:
    """Yield a unique temporary path under ``parent``.

    The path is deleted when the block succeeds or, with ``until_exit``, when the application exits.
    It is kept on failure because it may hold data needed for recovery. This is the only place
    where the library deletes anything.
    """
    folder = f"{parent}/tmp-{uuid4().hex}"
    yield folder
    system, path = _locate(spark, folder)
    if until_exit:
        system.deleteOnExit(path)
    else:
        system.delete(path, True)
