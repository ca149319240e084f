"""Near-duplicate detection with MinHash LSH, verified against the full shingle sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from casetide.llm import similarity
from casetide.llm.minhash import MinHash
from casetide.llm.storage import scratch, stored
from casetide.llm.words import TokenizedTexts
from casetide.operators.joins import join_lookup


def cluster_documents(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest doc_id in the row's connected component of similar texts, and
    that document is the one kept. A text that is null or has no words matches nothing. Neither
    does a row with a null doc_id: it is kept, with a null component. Rows that share a doc_id are
    each evaluated on their own text. Empty input returns an empty DataFrame.
    """
    return _assign_components(docs, minhash or MinHash()).drop("text_key")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Return the rows that ``cluster_documents`` marks as kept, with all their columns.

    Rows with the same doc_id and text are deduplicated to one.
    """
    assignments = _assign_components(docs, minhash or MinHash()).filter(
        col("doc_id").isNotNull()
    )
    key_counts = assignments.groupBy("doc_id", "text_key", "kept").count()
    duplicate_keys = stored(key_counts.filter("NOT kept OR count > 1"))
    join_condition = (docs["doc_id"] == duplicate_keys["doc_id"]) & (
        F.hash(docs["text"]) == duplicate_keys["text_key"]
    )
    exact_duplicates = docs.join(
        duplicate_keys, join_condition & duplicate_keys["kept"], "left_semi"
    )
    return docs.join(duplicate_keys, join_condition, "left_anti").union(
        exact_duplicates.dropDuplicates(["doc_id", "text"])
    )


def _assign_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    with scratch(docs.sparkSession) as store:
        sketches = store(
            similarity.sketch_documents(docs, TokenizedTexts.texts, minhash)
        )
        first_docs = similarity.find_first_documents(
            docs, sketches, TokenizedTexts.texts, minhash, store
        )
        component_id = when(col("doc_id").isNotNull(), coalesce("first_doc", "doc_id"))
        return stored(
            join_lookup(sketches, first_docs, ["digest"], "left").select(
                "doc_id",
                "text_key",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )
