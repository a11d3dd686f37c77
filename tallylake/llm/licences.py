"""Detect licences by the digest of their canonical text, using only built-in Spark functions.

Case, punctuation, spacing, copyright lines and equivalent spellings are normalised away. The full
text of a document, each of its paragraphs and each of its lines are then hashed and joined to the
digests of known licences. A segment must match in full, so a changed or added word prevents a
match, and a sentence that merely mentions a licence does not match.
"""

from __future__ import annotations

import csv
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    inline,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallylake.functions.text import unicode_lower
from tallylake.llm.columns import document_key
from tallylake.operators.joins import join_dimension
from tallylake.workspace import materialize

UNKNOWN = "unknown"
# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)

# Equivalent spellings in licence text, based on the SPDX matching guidelines.
_SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright line, plus an optional "all rights reserved" on the next line.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©(]*+"
    r"(?:copyright[ \t:]*+(?:©|\(c\)|[0-9]{4}|[\[<{])|©|\(c\)[ \t]*+[0-9]{4})"
    r".*+(?:\r?\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+$)?"
)
_TOKEN = r"[\p{L}\p{N}]++|[&\n]"


def load_known_licences(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue as ``licence``, ``category`` and ``text``.

    It contains short licences in full, standard file headers, and common one-line notices. Add rows
    for any other text that should be recognised.
    """
    rows = _read_csv_resource("catalogue.csv")
    for row in rows:
        row["text"] = _read_resource(row["file"]) if row["file"] else row["notice"]
    return _create_literal_df(spark, rows, ("licence", "category", "text"))


def load_known_digests(spark: SparkSession) -> DataFrame:
    """Load ``licence``, ``category`` and ``digest`` for the built-in catalogue and long licences.

    Long licences, such as the GPL, are stored only as the canonical digest of their published text.
    """
    long_licences_df = _create_literal_df(
        spark, _read_csv_resource("digests.csv"), ("licence", "category", "digest")
    )
    return compute_catalogue_digests(load_known_licences(spark)).union(long_licences_df)


def compute_catalogue_digests(catalogue: DataFrame) -> DataFrame:
    """Return ``licence``, ``category`` and ``digest`` for named entries with words in ``text``."""
    digests_df = catalogue.select(
        "licence", "category", _digest(canonicalize_lines(col("text")))
    )
    return digests_df.filter(isnotnull("licence") & (col("digest") != _digest(lit(""))))


def canonicalize_lines(text: Column) -> Column:
    """Normalise ``text`` to lower-case letters, digits and line breaks, with standard spellings."""
    stripped = regexp_replace(unicode_lower(text), _COPYRIGHT_LINE, "")
    spelling_map = create_map(
        *(lit(word) for pair in _SPELLING_VARIANTS.items() for word in pair)
    )
    words = transform(
        regexp_extract_all(stripped, lit(_TOKEN), 0),
        lambda word: when(word.isin(*_SPELLING_VARIANTS), spelling_map[word]).otherwise(
            word
        ),
    )
    return array_join(words, "")


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Detect the licences of each document in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``canonical_sha256`` (of the full text), ``licences`` (sorted and distinct),
    ``category`` (the most restrictive among them, or ``unknown``) and ``is_licence_text`` (whether
    the entire document matches a known text). Paragraph and line matches are ignored for such a
    document, since a licence may quote other notices.

    Texts are not truncated; null and empty texts match nothing. Rows are deduplicated by id and
    text. A text that the catalogue lists under several licences matches all of them, and a category
    that is not in ``CATEGORIES`` ranks as the least restrictive. Other columns are ignored, and
    empty input returns no rows.
    """
    known_digests_df = (
        load_known_digests(docs.sparkSession)
        if catalogue is None
        else compute_catalogue_digests(catalogue)
    )
    lookup_df = materialize(known_digests_df.distinct())

    lines = col("lines")
    canonical_df = docs.select(
        document_key().alias("key"),
        canonicalize_lines(coalesce("text", lit(""))).alias("lines"),
    )
    segments = concat(array(lines), split(lines, r"\n\n+"), split(lines, "\n"))
    segments_df = canonical_df.select(
        "key", posexplode(array_distinct(segments)).alias("at", "unit")
    )
    hashed_df = segments_df.select(
        "key", (col("at") == 0).alias("whole"), _digest(col("unit"))
    )

    is_full_text = col("whole")
    is_matched = col("licence").isNotNull()
    category_rank = array_position(lit(list(CATEGORIES)), col("category"))
    match = when(is_matched, struct(category_rank, "category", "licence", "whole"))
    by_document = (
        join_dimension(hashed_df, lookup_df, "digest", "left")
        .filter(is_full_text | is_matched)
        .groupBy("key")
    )
    summary_df = by_document.agg(
        F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
        collect_set(match).alias("matches"),
        bool_or(is_full_text & is_matched).alias("is_licence_text"),
    )
    applicable_matches = F.filter(
        "matches", lambda m: m.whole == col("is_licence_text")
    )
    return summary_df.select(
        "key.doc_id",
        "canonical_sha256",
        sort_array(array_distinct(applicable_matches.licence)).alias("licences"),
        coalesce(array_max(applicable_matches).category, lit(UNKNOWN)).alias(
            "category"
        ),
        "is_licence_text",
    )


def _digest(lines: Column) -> Column:
    return sha2(replace(lines, lit("\n")), 256).alias("digest")


def _read_resource(name: str) -> str:
    return (package_files(__package__) / "licence_texts" / name).read_text("utf-8")


def _read_csv_resource(name: str) -> list[dict[str, str]]:
    return list(csv.DictReader(_read_resource(name).splitlines()))


def _create_literal_df(
    spark: SparkSession, rows: list[dict], columns: tuple[str, ...]
) -> DataFrame:
    structs = (
        struct(*(lit(row[name]).alias(name) for name in columns)) for row in rows
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
