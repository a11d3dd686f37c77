"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns, so
extra columns pass through regardless of name. Empty input produces empty output. Texts are
processed without truncation.

To write the cleaned texts and sequences, run ``python corpus_pipeline.py CORPUS OUTPUT``, or pass
the same script and arguments to ``spark-submit``. Use ``--resume`` to continue an interrupted run.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake import build_session
from tallylake.llm.decontamination import decontaminate
from tallylake.llm.personal_data import BootstrapConfig
from tallylake.llm.queries import (
    train_language_model,
    build_packing_manifest,
    training_sequences,
)
from tallylake.llm.simhash import SimHash
from tallylake.llm.steps import CheckpointStore
from tallylake.llm.tables import read_table, table_path
from tallylake.operators.sizing import repartition_if_small
from tallylake.workspace import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or score below 50% for every language.

    The model is trained on the ``lang`` labels. Unlabeled rows are classified like any other; if
    all labels are null, every text containing a letter is kept. Ties between two languages and
    duplicate rows are also kept.
    """
    return train_language_model(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest-id row per group of exact or near duplicates.

    Null and empty texts form one group. Null ids sort last, and ties between equal ids are broken
    by text hash.
    """
    return SimHash().deduplicate(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove matching spans from the rest.

    Null and empty texts are unchanged, and duplicate rows are treated identically.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type. All rows are kept, including duplicates.

    Null and empty texts are unchanged, and overlapping matches are redacted as a single span.
    """
    return BootstrapConfig().redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in the packed 2,048-token sequences.

    A null or empty text becomes a single EOS token. Duplicate rows are packed separately, chunks of
    equal length are interchangeable, and ``doc_id`` is the only input column retained.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", remove_benchmark),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_if_small(docs), sf_dir))
    return docs


def write_training_data(
    spark: SparkSession, corpus: str, output: str, resume: bool = False
) -> dict[str, DataFrame]:
    """Write each cleaning stage's result and the packed ``sequences`` under ``output``.

    Returns the tables keyed by name. Unlike the packing manifest from :func:`run`, they contain the
    texts and token ids, and persist after the application exits. With ``resume``, stages completed
    by a previous run on the same input files are skipped.
    """
    input_paths = [table_path(corpus, name) for name in ("documents", "benchmark")]
    checkpoints = CheckpointStore.open(spark, output, input_paths, resume)
    docs = read_table(spark, corpus, "documents")
    tables = {}
    for name, stage in STAGES[:-1]:
        docs = tables[name] = checkpoints.step(
            name, partial(stage, spark, repartition_if_small(docs), corpus)
        )
    tables["sequences"] = checkpoints.step(
        "sequences", partial(training_sequences, docs)
    )
    return tables


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for each stage's texts and for the sequences"
    )
    parser.add_argument(
        "--resume", action="store_true", help="finish a run that stopped"
    )
    args = vars(parser.parse_args())
    for name, df in write_training_data(build_session(), **args).items():
        print(f"{name}: {df.count():,} rows")


if __name__ == "__main__":
    main()
