from __future__ import annotations

import pytest
from pyspark.sql.functions import assert_true, col

from tallylake.llm.steps import CheckpointStore
from tests.support import bag


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "source.txt"
    path.write_text("first")
    return path


def test_resume_reruns_failed_step_and_skips_completed_step(spark, tmp_path, source):
    df = spark.range(4, numPartitions=4)
    failing_df = df.filter(assert_true(col("id") < 3, "disk lost").isNull())
    store = CheckpointStore.open(spark, str(tmp_path / "out"), [str(source)])
    store.step("empty", lambda: df.limit(0))
    with pytest.raises(Exception, match="disk lost"):
        store.step("numbers", lambda: failing_df)

    store = CheckpointStore.open(
        spark, str(tmp_path / "out"), [str(source)], resume=True
    )
    assert store.step("empty", pytest.fail).isEmpty()
    assert bag(store.step("numbers", lambda: df)) == bag(df)


def test_existing_checkpoint_requires_resume_with_unchanged_input(
    spark, tmp_path, source
):
    args = (spark, str(tmp_path / "out"), [str(source)])
    CheckpointStore.open(*args)
    with pytest.raises(FileExistsError):
        CheckpointStore.open(*args)
    source.write_text("second")
    with pytest.raises(ValueError, match="input files"):
        CheckpointStore.open(*args, resume=True)
