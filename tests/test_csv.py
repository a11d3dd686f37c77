"""Tests for CSV landing snapshots and delivered files. Edge-case strings are synthetic."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from datetime import date
from itertools import product
from uuid import uuid4

import pytest
from pyspark.sql.functions import assert_true, col, spark_partition_id

from tallylake.model import PAYMENTS, PRODUCT_LINES, TABLES
from tallylake.operators.schema import enforce_schema
from tallylake.quality.landed import (
    detect_header_drift,
    primary_key_violations,
    read_snapshot_records,
)
from tallylake.session import get_shuffle_partitions
from tallylake.sources import deliveries
from tallylake.sources.dataset import SCHEMAS, read_table
from tallylake.sources.landing import LandingZone
from tests.support import (
    LARGE_DATA_SETTINGS,
    bag,
    get_file_mtimes,
    create_df,
    physical_plan,
    settings,
    work_done,
)

SPECIAL_CHARS = '",\n\r\\ a\0#﻿\t\U0001f682'
TEXTS = [
    "".join(chars)
    for size in (1, 2, 3)
    for chars in product(SPECIAL_CHARS, repeat=size)
]
TEXTS += ["None", "NULL", "null", "NA", "007", 'a "long", text\n' * 10_000]


def create_deliveries_df(spark, table: str, *contents: str):
    rows = [(file_id, table, None, content) for file_id, content in enumerate(contents)]
    return create_df(spark, SCHEMAS["landing_files"], rows)


def test_landing_round_trips_special_characters(spark, lake):
    df = create_df(spark, "a string, b string", [(text, text) for text in TEXTS])
    lake.landing.write("texts", df)
    assert bag(lake.landing.read("texts")) == bag(df)


def test_quality_checks_read_snapshot_text_unchanged(spark, lake):
    rows = [{"productline": text} for text in [*TEXTS, '""a']]
    lake.landing.write(
        PRODUCT_LINES.name, create_df(spark, PRODUCT_LINES.source_schema, rows)
    )

    records = read_snapshot_records(lake.landing, [PRODUCT_LINES])
    violations_df = primary_key_violations(records, [PRODUCT_LINES])
    assert bag(violations_df) == {("productlines", '""a', 2, "duplicate"): 1}


def test_landed_files_are_standard_csv(spark, tmp_path):
    rows = [
        ('say "hi", ok', "", date(2025, 1, 9), b"\x00\xff"),
        (None, None, None, None),
    ]
    landing = LandingZone(spark, str(tmp_path))
    landing.write(
        "t", create_df(spark, "a string, b string, c date, d binary", rows).coalesce(1)
    )

    [name] = get_file_mtimes(tmp_path)
    assert (
        tmp_path / name
    ).read_text() == 'a,b,c,d\n"say ""hi"", ok",,2025-01-09,00FF\n,,,\n'
    assert bag(landing.read("t").select("b")) == {(None,): 2}


def test_landing_overwrites_snapshot_and_limits_records_per_file(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path), records_per_file=10)
    landing.write("t", spark.range(100))
    landing.write("t", spark.range(25).coalesce(1))
    assert (landing.read("t").count(), len(get_file_mtimes(tmp_path))) == (25, 3)


def test_landing_write_returns_record_count(spark, lake):
    ids = spark.range(25)
    empty_df = ids.filter("id < 0").distinct()
    for df, count in [
        (ids, 25),
        (ids.orderBy(-ids.id), 25),
        (ids.limit(0), 0),
        (empty_df, 0),
    ]:
        assert lake.landing.write("t", df) == lake.landing.read("t").count() == count


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_single_file_written_by_external_tool(spark, tmp_path, line_end):
    (tmp_path / "t.csv").write_bytes(
        line_end.join(["a,b", '1,"x\ny"', "2,z ", ""]).encode()
    )
    df = LandingZone(spark, str(tmp_path)).read("t")
    assert (df.columns, set(bag(df))) == (["a", "b"], {("1", "x\ny"), ("2", "z ")})


@pytest.mark.parametrize("part_bytes", [1_501, 20_000])
def test_single_file_is_read_in_parallel_across_split_boundaries(
    spark, tmp_path, part_bytes
):
    texts = [*TEXTS[:-1], 'a "long", text\n' * 400, "no quotes\n\n" * 500, "x" * 4_000]
    rows = [(text, str(i), text) for i, text in enumerate(texts)]
    with open(tmp_path / "t.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([("a", "b", "c"), (), *rows])

    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(part_bytes)}):
        result_df = LandingZone(spark, str(tmp_path)).read("t")
    assert bag(result_df) == Counter(rows)
    assert len(bag(result_df.select(spark_partition_id()))) > 1


@pytest.mark.parametrize("broken_at", [(), (0,), (2_500, 4_999)])
def test_only_splits_with_multiline_records_are_shuffled(spark, tmp_path, broken_at):
    rows = [(str(n), "x\n\ny" if n in broken_at else 'a "b", c') for n in range(5_000)]
    with open(tmp_path / "t.csv", "w", newline="") as file:
        csv.writer(file).writerows([("a", "b"), *rows])

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}), work_done(
        spark
    ) as metrics:
        assert bag(LandingZone(spark, str(tmp_path)).read("t")) == Counter(rows)
    assert metrics["shuffled"] < 50 + 500 * len(broken_at)


def test_large_split_is_sorted_in_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallylake.sources.single_csv.PART_LINES", 101)
    (tmp_path / "t.csv").write_text("a,b\n" + '1,"x\ny"\n' * 500)

    result_df = LandingZone(spark, str(tmp_path)).read("t")
    assert bag(result_df) == {("1", "x\ny"): 500}
    assert max(bag(result_df.select(spark_partition_id())).values()) <= 51


@pytest.mark.parametrize("part_lines", [1, 3, 100])
@pytest.mark.parametrize("header", ["a,b", '"a\n\na",b'])
def test_single_file_read_preserves_null_duplicate_and_ragged_records(
    spark, tmp_path, monkeypatch, header, part_lines
):
    monkeypatch.setattr("tallylake.sources.single_csv.PART_LINES", part_lines)
    records = [",", "", '"",', "a,b", "1", "2,3,4", '"x\n5,6\ny","\n\n""z"""', ',"\n"']
    (tmp_path / "t.csv").write_text("\n".join([header, *records, *records]))

    expected = [(None, None), (None, None), ("a", "b"), ("1", None), ("2", "3")]
    expected += [("x\n5,6\ny", '\n\n"z"'), (None, "\n")]
    assert bag(LandingZone(spark, str(tmp_path)).read("t").toDF("a", "b")) == Counter(
        expected * 2
    )


def test_single_file_read_raises_on_unclosed_quote(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a,b\n1,"x\n2,y\n')
    with pytest.raises(ValueError, match="never closed"):
        LandingZone(spark, str(tmp_path)).read("t")


@pytest.mark.parametrize("store", ["mounted", "joins files", "streams only"])
def test_parallel_single_file_write_matches_coalesced_write(
    spark, tmp_path, monkeypatch, store
):
    texts_df = create_df(
        spark, "a string, b binary", [(text, b"\x00\xff") for text in TEXTS]
    )
    df = texts_df.filter(spark_partition_id() > 0).union(texts_df)
    LandingZone(spark, str(tmp_path / "one")).write("t", df.coalesce(1))
    [expected] = (tmp_path / "one" / "t").glob("*.csv")

    root = f"file:{tmp_path}"
    monkeypatch.setattr("tallylake.sources.files.STRETCH_BYTES", 20_011)
    if store == "joins files":
        # Simulate HDFS with Hadoop's RawLocalFileSystem, which has the same concat API.
        hadoop = spark._jvm.org.apache.hadoop.fs
        raw_fs = hadoop.FileSystem.getLocal(
            spark._jsc.hadoopConfiguration()
        ).getRawFileSystem()
        monkeypatch.setattr(
            "tallylake.sources.files._locate", lambda _, uri: (raw_fs, hadoop.Path(uri))
        )
        monkeypatch.setattr("tallylake.sources.files._is_mounted", lambda _: False)
        monkeypatch.delattr("tallylake.sources.files._copy_as_stream")
    elif store == "streams only":
        mount_table = f"store{uuid4().hex}"
        spark._jsc.hadoopConfiguration().set(
            f"fs.viewfs.mounttable.{mount_table}.link./lake", root
        )
        root = f"viewfs://{mount_table}/lake"

    LandingZone(spark, f"{root}/by many").write_single_file("t", df)
    assert list(get_file_mtimes(tmp_path / "by many")) == ["t.csv"]
    assert (tmp_path / "by many" / "t.csv").read_bytes() == expected.read_bytes()


def test_single_file_write_includes_header_for_empty_input(spark, tmp_path):
    LandingZone(spark, str(tmp_path)).write_single_file(
        "t", create_df(spark, "a string, b int", [])
    )
    assert (tmp_path / "t.csv").read_text() == "a,b\n"


def test_single_file_is_not_created_when_source_read_fails(spark, tmp_path):
    df = spark.range(8, numPartitions=4).filter(
        assert_true(col("id") < 7, "lost").isNull()
    )
    with pytest.raises(Exception, match="lost"):
        LandingZone(spark, str(tmp_path)).write_single_file("t", df)
    assert not (tmp_path / "t.csv").exists()


@pytest.mark.parametrize("land", [LandingZone.write, LandingZone.write_single_file])
def test_single_file_write_raises_if_table_exists(spark, tmp_path, land):
    landing = LandingZone(spark, str(tmp_path))
    land(landing, "t", spark.range(2))
    with pytest.raises(FileExistsError):
        landing.write_single_file("t", spark.range(5))
    assert bag(landing.read("t")) == {("0",): 1, ("1",): 1}


def test_snapshot_read_raises_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "t" / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        LandingZone(spark, str(tmp_path)).read("t").collect()


def test_delivery_preserves_special_characters_with_reordered_and_extra_columns(spark):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(
        ["image", "note", "productline", "htmldescription", "textdescription"]
    )
    writer.writerows([text, text, str(i), "", text] for i, text in enumerate(TEXTS))

    files_df = create_deliveries_df(spark, "productlines", buffer.getvalue())
    records_df = deliveries.table_records(files_df, PRODUCT_LINES)
    expected = Counter((str(i), text, None, text) for i, text in enumerate(TEXTS))
    assert bag(records_df.select(*PRODUCT_LINES.columns)) == expected


def test_delivery_supports_mixed_case_header_bom_and_crlf(spark, tmp_path):
    lines = [
        "\ufeffcustomerNumber,checkNumber,paymentDate,Amount",
        '1,"A\r\nB",d,5',
        "",
        "2,C,d,",
    ]
    (tmp_path / "payments").mkdir()
    (tmp_path / "payments" / "1.csv").write_bytes("\r\n".join([*lines, ""]).encode())

    records_df = deliveries.table_records(
        deliveries.read_folder(spark, str(tmp_path)), PAYMENTS
    )
    expected = [("1", "A\r\nB", "d", "5"), ("2", "C", "d", None)]
    assert bag(records_df.select(PAYMENTS.columns)) == Counter(expected)


def test_delivery_accepts_ragged_records_and_rejects_files_with_missing_columns(spark):
    files_df = create_deliveries_df(
        spark,
        "payments",
        'customernumber,checknumber,paymentdate,amount\n1,A\n\n2,B,d,5,surplus\n""\n',
        "customernumber,checknumber,paymentdate,amount",
        "paymentdate,customernumber\nd,3",
    )
    accepted = {("1", "A", None, None), ("2", "B", "d", "5"), (None,) * 4}

    def collect_records(**options) -> set:
        records_df = deliveries.table_records(files_df, PAYMENTS, **options)
        return set(bag(records_df.select(PAYMENTS.columns)))

    assert collect_records() == accepted
    assert collect_records(include_rejected=True) == accepted | {("3", None, "d", None)}
    [rejected] = deliveries.rejected_files(files_df).collect()
    assert (rejected.file_id, rejected.missing_columns) == (
        2,
        ["checknumber", "amount"],
    )


@pytest.mark.parametrize("large_scan", [False, True])
def test_large_file_is_parsed_in_parallel(spark, monkeypatch, large_scan):
    monkeypatch.setattr(deliveries, "occupies_all_cores", lambda _: large_scan)
    monkeypatch.setattr(deliveries, "LARGE_FILE_BYTES", 10_000)
    content = "\n".join(
        [",".join(PAYMENTS.columns), *(f"{i},A,d,5" for i in range(40_000))]
    )
    records_df = deliveries.table_records(
        create_deliveries_df(spark, "payments", content), PAYMENTS
    )

    with settings(spark, LARGE_DATA_SETTINGS):
        rows_per_partition = bag(records_df.select(spark_partition_id()))
    assert rows_per_partition.total() == records_df.distinct().count() == 40_000
    assert max(rows_per_partition.values()) <= 12_000


def test_file_splitting_preserves_record_counts_and_numbering(spark, monkeypatch):
    header = ",".join(PAYMENTS.columns)
    contents = header + '\n1,"A\n\nB",d,5\n\n2,C' * 1500, header + "\n" * 9
    files_df = create_deliveries_df(spark, "payments", *contents)
    columns = ["file_id", "record_count", "ragged_records"]
    unsplit_counts = bag(detect_header_drift(files_df).select(columns))
    monkeypatch.setattr(deliveries, "LARGE_FILE_BYTES", 0)

    assert (
        bag(detect_header_drift(files_df).select(columns))
        == unsplit_counts
        == {(0, 3000, 1500): 1, (1, 0, 0): 1}
    )
    record_numbers_df = deliveries.records(files_df).select("record_number")
    assert bag(record_numbers_df) == {(number,): 1 for number in range(1, 3001)}


def test_small_files_in_one_split_are_repartitioned_for_parsing(spark):
    contents = [f"{','.join(PAYMENTS.columns)}\n{i},A,d,5" for i in range(2000)]
    records_df = deliveries.table_records(
        create_deliveries_df(spark, "payments", *contents).coalesce(1), PAYMENTS
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert len(
            bag(records_df.select(spark_partition_id()))
        ) == get_shuffle_partitions(spark)


def test_small_files_are_not_shuffled_when_scan_uses_all_cores(
    spark, awkward_dir, monkeypatch
):
    files_df = read_table(spark, awkward_dir, "landing_files")
    expected = bag(deliveries.table_records(files_df, PAYMENTS))
    monkeypatch.setattr(deliveries, "occupies_all_cores", lambda _: True)
    with work_done(spark) as metrics:
        assert bag(deliveries.table_records(files_df, PAYMENTS)) == expected
    assert metrics["shuffled"] == 0


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_enforce_schema_codegen_stays_below_jit_method_size_limit(
    spark, awkward_dir, table
):
    records_df = deliveries.table_records(
        read_table(spark, awkward_dir, "landing_files"), table
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = physical_plan(
            enforce_schema(records_df, table.curated_schema), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
