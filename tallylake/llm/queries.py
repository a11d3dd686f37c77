"""Predefined jobs that take ``(spark, data_dir)`` and run the operators on a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tallylake.llm.decontamination import find_contamination
from tallylake.llm.language import LanguageModel
from tallylake.llm.licences import scan_licences
from tallylake.llm.neighbours import GraphIndex
from tallylake.llm.packing import assemble_sequences, chunk_documents, pack
from tallylake.llm.personal_data import RULES, BootstrapConfig
from tallylake.llm.quality import QualityModel
from tallylake.llm.simhash import SimHash
from tallylake.llm.tables import read_table
from tallylake.llm.tokens import Encoder, vocabulary_file

PACKING_VOCABULARY = "word_bpe_49k.json"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other vectors for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(vectors).search(vectors.filter(col("vec_id") % 100 == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the corpus and return each document's score and ``keep`` flag."""
    docs = read_table(spark, data_dir, "documents")
    return QualityModel.train(docs).score(docs)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 2,048 tokens."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are held out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    predictions = train_language_model(docs).identify(docs)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its group."""
    groups = SimHash().groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's known licences, comma-separated, and the most restrictive category."""
    detections = scan_licences(read_table(spark, data_dir, "documents"))
    return detections.withColumn("licences", array_join("licences", ","))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    detections = BootstrapConfig().find(read_table(spark, data_dir, "documents"))
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("long")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in RULES),
        sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents that are not held out."""
    return LanguageModel.train(docs.filter(~_is_held_out()))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs``, replacing each chunk's token ids with their checksum."""
    return pack(_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"))


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return each sequence's token ids and the documents it contains."""
    return assemble_sequences(pack(_pieces(docs)))


def _pieces(docs: DataFrame) -> DataFrame:
    return chunk_documents(docs, Encoder.load(vocabulary_file(PACKING_VOCABULARY)))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, in ``RULES`` order, other kinds last."""

    def build_sort_key(span: Column) -> Column:
        rule_position = array_position(lit(list(RULES)), span.kind)
        label = concat_ws(":", span.kind, span.start, span.end).alias("label")
        return struct(rule_position == 0, rule_position, span.kind, span.start, label)

    return array_join(sort_array(transform(spans, build_sort_key))["label"], ",")
