"""Maintain token totals by source, language and tokenizer version incrementally from signed deltas.

A document is tokenized once, when it is inserted or updated. Inserts add its counts to the totals
and deletes subtract them, so a batch processes only its changes and never needs a full recount.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, octet_length

from tallylake.llm.tokens import ID_BYTES, Encoder
from tallylake.llm.workers import apply_row_udf
from tallylake.sources import files

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = ", ".join(
    [*(f"{c} string" for c in GROUP_COLUMNS), *(f"{c} bigint" for c in MEASURE_COLUMNS)]
)


def count_tokens(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return ``doc_id``, the group columns and the measure columns for each row of ``docs``.

    A null or empty text counts as a document with zero tokens, a null source or language forms its
    own group, and duplicate rows are each counted. Texts are not truncated, other columns are
    ignored, and an empty table gives no rows.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def count_text_tokens(text: str | None) -> int:
        return len(encoder_bc.value.packed_ids(text or "")) // ID_BYTES

    return docs.select(
        "doc_id",
        "source",
        "lang",
        lit(encoder.version).alias("tokenizer_version"),
        lit(1).cast("long").alias("n_docs"),
        apply_row_udf(docs.sparkSession, count_text_tokens, "long", "text").alias(
            "n_tokens"
        ),
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents with the given ``counts``."""
    return counts.select(*GROUP_COLUMNS, *MEASURE_COLUMNS)


def deleted(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the ``counts`` they were added with."""
    return counts.select(
        *GROUP_COLUMNS, *((-col(name)).alias(name) for name in MEASURE_COLUMNS)
    )


def compute_count_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace ``before`` with ``after``. A document may change groups."""
    return deleted(before).unionByName(inserted(after))


@dataclass(frozen=True)
class TokenRollup:
    """Totals stored in ``folder`` and updated by batches of deltas. Supports one writer at a time.

    A commit writes the updated totals to a new directory, then creates an empty marker file whose
    name encodes that directory and the batch id. Totals without a marker are never read, so commits
    are idempotent: a failed one can be retried, and one that already succeeded is skipped.
    """

    spark: SparkSession
    folder: str

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return [batch_id for _, batch_id in self._commits()]

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` per group, omitting all-zero groups."""
        commits = self._commits()
        if not commits:
            return self.spark.createDataFrame([], _TOTALS_SCHEMA)
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self.folder}/totals/{commits[-1][0]}"
        )

    def commit(self, deltas: DataFrame, batch_id: int | str) -> bool:
        """Apply signed ``deltas`` and return True, or return False if already committed.

        The signature matches ``foreachBatch``. Batches may arrive out of order, so a total can be
        negative while a delete precedes its insert. A null measure counts as zero, and an empty
        batch is committed like any other.
        """
        committed_ids = self.batches()
        if str(batch_id) in committed_ids:
            return False
        sums = [
            coalesce(F.sum(name), lit(0)).cast("long").alias(name)
            for name in MEASURE_COLUMNS
        ]
        totals = (
            self.totals()
            .unionByName(inserted(deltas))
            .groupBy(*GROUP_COLUMNS)
            .agg(*sums)
        )
        attempt_id = uuid4().hex
        has_nonzero_measure = greatest(*map(F.abs, MEASURE_COLUMNS)) > 0
        totals.filter(has_nonzero_measure).write.parquet(
            f"{self.folder}/totals/{attempt_id}"
        )
        marker = (
            f"{len(committed_ids):012d}-{attempt_id}-{quote(str(batch_id), safe='')}"
        )
        files.write_text(self.spark, f"{self.folder}/commits/{marker}")
        return True

    def _commits(self) -> list[tuple[str, str]]:
        markers = files.list_names(self.spark, f"{self.folder}/commits")
        fields = (marker.split("-", 2) for marker in markers)
        return [(attempt_id, unquote(batch_id)) for _, attempt_id, batch_id in fields]
