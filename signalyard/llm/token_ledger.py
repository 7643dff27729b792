"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

The ledger stores a journal of deltas and their running totals. Each batch reverses the existing journal
entries for its documents and adds their new counts, so inserts, deletes and updates share one code path.
Only the batch's deltas are applied to the totals; the full corpus is never re-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.batches import map_texts
from signalyard.llm.columns import sanitize_text
from signalyard.llm.staging import measured
from signalyard.llm.tokenizer import TextEncoder
from signalyard.sources.loads import LoadId
from signalyard.sources.scratch import materialize, short_lived_stages
from signalyard.sources.store import Store

DIMENSIONS = ("source", "lang", "tokenizer")

_SCHEMA = """
    doc_id bigint, source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint, book string"""
_JOURNAL, _TOTALS = "book=journal", "book=totals"


def count_tokens(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return `doc_id, source, lang, tokenizer, n_tokens` for each row. Null or empty text has 0 tokens."""
    n_tokens = map_texts(
        docs.sparkSession, sanitize_text(), encoder.count, "bigint"
    ).alias("n_tokens")
    return docs.select(
        "doc_id", "source", "lang", F.lit(encoder.version).alias("tokenizer"), n_tokens
    )


class TokenLedger:
    """Token count ledger stored at `path`. Concurrent writers are not supported.

    A batch's deltas, the updated totals and the batch ID are committed atomically, so an interrupted batch can
    be retried and replaying a committed batch is a no-op. A null source or language forms its own group. Rows
    in a batch with duplicate or null IDs are all counted, and are later replaced or deleted together.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = Store(
            spark, path, _SCHEMA, partition_by=["book"], sort_by=["doc_id"]
        )

    def totals(self) -> DataFrame:
        """Return `source, lang, tokenizer, n_documents, n_tokens` for every non-empty group."""
        return self._store.read([_TOTALS]).drop("doc_id", "book")

    def journal(self) -> DataFrame:
        """Return all committed deltas."""
        return self._store.read([_JOURNAL]).drop("book")

    def commit(self, batch_id: LoadId, changes: DataFrame) -> None:
        """Upsert document token counts from rows with the `count_tokens` output schema.

        A row with a null `n_tokens` deletes its document for that tokenizer, or is ignored if there is no match.
        """
        self._apply(batch_id, changes, ["doc_id", "tokenizer"])

    def reconcile(self, batch_id: LoadId, counts: DataFrame) -> None:
        """Like `commit`, but for a full snapshot: for each tokenizer in `counts`, missing documents are deleted."""
        self._apply(batch_id, counts, ["tokenizer"])

    def _apply(
        self, batch_id: LoadId, changes: DataFrame, merge_keys: list[str]
    ) -> None:
        if self._store.has(batch_id):
            return
        with short_lived_stages(self._store.spark):
            changes = materialize(
                changes.select(F.col("doc_id").cast("bigint"), *DIMENSIONS, "n_tokens")
            )
            scope = F.struct(*merge_keys).alias("scope")
            changed_keys = measured(changes.select(scope).distinct(), row_bytes=128)
            existing = (
                self.journal()
                .select("*", scope)
                .join(changed_keys, "scope", "left_semi")
                .drop("scope")
            )
            reversals = existing.withColumns(
                {name: -F.col(name) for name in ("n_documents", "n_tokens")}
            )
            additions = changes.filter(F.col("n_tokens").isNotNull()).withColumn(
                "n_documents", F.lit(1)
            )
            deltas = materialize(
                _sum_net_totals(reversals.unionByName(additions), "doc_id", *DIMENSIONS)
            )
            totals = _sum_net_totals(
                self.totals().unionByName(deltas.drop("doc_id")), *DIMENSIONS
            )
            journal = deltas.withColumn("book", F.lit("journal"))
            ledger_rows = journal.unionByName(
                totals.withColumn("book", F.lit("totals")), allowMissingColumns=True
            )
            self._store.append(ledger_rows, batch_id, replacing=[_TOTALS])


def _sum_net_totals(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum document and token counts by key, dropping groups where both net to zero."""
    sums = entries.groupBy(*keys).agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter((F.col("n_documents") != 0) | (F.col("n_tokens") != 0))
