"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch is converted to signed deltas: its new counts minus the stored counts for the same documents.
The deltas are appended to a log and added to the totals. Both are committed in a single version together
with the batch name, so redelivering or retrying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from snapledger.llm.vocabulary import Vocabulary, token_count
from snapledger.operators.joins import prefilter_by_batch_keys
from snapledger.operators.rows import last_per_key
from snapledger.sources.ledger import Ledger
from snapledger.sources.scratch import scratch_scope, stage

_GROUP_COLUMNS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)
_SCHEMAS = {
    "token_totals": _TOTALS_SCHEMA,
    "token_deltas": f"doc_id bigint, {_TOTALS_SCHEMA}",
}


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the tokens of each full text, in the schema that `TokenTotals.commit` expects. A null text has 0 tokens."""
    n_tokens = token_count("text", vocabulary).alias("n_tokens")
    return documents.select(
        "doc_id", "source", "lang", lit(vocabulary.version).alias("tokenizer"), n_tokens
    )


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum deltas by key, with map-side partial aggregation, and drop groups that net to zero."""
    sums = deltas.groupBy(*keys).agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter("n_documents != 0 OR n_tokens != 0")


def _normalize_counts(counts: DataFrame) -> DataFrame:
    typed = counts.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS bigint)",
        "CAST(source AS string)",
        "CAST(lang AS string)",
        "coalesce(CAST(tokenizer AS string), '') AS tokenizer",
        "1L AS n_documents",
        "coalesce(CAST(n_tokens AS bigint), 0) AS n_tokens",
    )
    return last_per_key(typed, ["doc_id", "tokenizer"], ["n_tokens", "source", "lang"])


class TokenTotals:
    """Token totals stored in a ledger at the given location."""

    def __init__(self, spark: SparkSession, location: str):
        self._ledger = Ledger(spark, location, schemas=_SCHEMAS)

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for each non-empty ``source``, ``lang`` and ``tokenizer`` group."""
        self._ledger.refresh()
        return self._ledger.read("token_totals")

    def commit(
        self,
        batch: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically and return whether it was new. An already committed batch is skipped unread.

        Rows with a null ``doc_id`` and extra columns are ignored. A null source or language forms its own
        group, a null tokenizer becomes ``''``, and a null count becomes 0. Rows are deduplicated by document
        and tokenizer, keeping the highest count. An empty batch only records its name as committed.

        Args:
            batch: The batch name, used as an idempotency key. It must be stable across retries.
            counts: Rows of ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens``, upserted
                by document and tokenizer.
            deleted: The ``doc_id`` of documents to delete across all tokenizers. Unknown ids are
                ignored. Deletions are applied before the ``counts`` of the same batch.
        """
        self._ledger.refresh()
        if batch in self._ledger.batches:
            return False
        with scratch_scope(self._ledger.spark), self._ledger.transaction() as txn:
            log = txn.read("token_deltas")
            upserts = stage(
                log.limit(0) if counts is None else _normalize_counts(counts)
            )
            deleted_ids = (
                (log.limit(0) if deleted is None else deleted)
                .selectExpr("CAST(doc_id AS bigint)")
                .distinct()
            )
            upsert_keys = upserts.selectExpr("doc_id", "tokenizer AS only")
            affected_keys = stage(
                upsert_keys.unionByName(deleted_ids, allowMissingColumns=True)
            )
            join_condition = expr(
                "log.doc_id = touched.doc_id AND coalesce(touched.only = log.tokenizer, true)"
            )
            existing = (
                prefilter_by_batch_keys(log, affected_keys, "doc_id")
                .alias("log")
                .join(affected_keys.alias("touched"), join_condition, "semi")
            )
            retractions = existing.withColumns(
                {name: -col(name) for name in ("n_documents", "n_tokens")}
            )
            deltas = txn.append(
                "token_deltas",
                _sum_deltas(
                    retractions.unionByName(upserts), "doc_id", *_GROUP_COLUMNS
                ),
            )
            txn.replace(
                "token_totals",
                _sum_deltas(
                    txn.read("token_totals").unionByName(deltas.drop("doc_id")),
                    *_GROUP_COLUMNS,
                ),
            )
            txn.batches[batch] = self._ledger.version + 1
        return True

    def compact(self) -> None:
        """Compact the delta log to one row per current count. Totals and batch names are unchanged."""
        self._ledger.refresh()
        self._ledger.replace(
            "token_deltas",
            _sum_deltas(self._ledger.read("token_deltas"), "doc_id", *_GROUP_COLUMNS),
        )
