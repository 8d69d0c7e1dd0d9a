"""Compute per-document metrics on narrow projections and use them to filter or replicate rows.

Rows with the same `doc_id` and `text` are one document. Null text is treated as an empty string,
and a null id is a valid id that sorts last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealbook.llm.columns import null_to_empty
from sealbook.operators.frames import collect_small
from sealbook.operators.joins import skew_join
from sealbook.operators.keys import first_per_key
from sealbook.scratch import materialize_with_metric

DOCUMENT_KEY = ["doc_id", "text_hash"]

BROADCAST_BYTES = 10 << 20
# Estimated size of a row with a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 128

MAX_CLASSES = 256


def broadcast_if_small(df: DataFrame, size_bytes: int | None) -> DataFrame:
    """Hint a broadcast join, or a sort-merge join if `size_bytes` exceeds `BROADCAST_BYTES`."""
    return F.broadcast(df) if (size_bytes or 0) <= BROADCAST_BYTES else df.hint("merge")


def select_with_document_key(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select only the document key and the given columns."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return docs.select(
        "doc_id", F.xxhash64(null_to_empty("text")).alias("text_hash"), *aliased_cols
    )


def compute_document_metrics(
    docs: DataFrame, **metrics: Column
) -> tuple[DataFrame, int]:
    """Materialize each document's key, `n_rows` and metrics; return them with the document count.

    If a metric differs across a document's rows, the minimum is used.
    """
    grouped = select_with_document_key(docs, **metrics).groupBy(*DOCUMENT_KEY)
    min_exprs = (F.min(name).alias(name) for name in metrics)
    return materialize_with_metric(
        grouped.agg(F.count("*").alias("n_rows"), *min_exprs), F.count("*")
    )


def replicate_documents(
    docs: DataFrame, metrics_df: DataFrame, copies: Column, mostly_stay: bool = True
) -> DataFrame:
    """Repeat each document `copies` times, preserving all columns. A count of zero drops it.

    `copies` is evaluated on `metrics_df`, the output of `compute_document_metrics`. Set
    `mostly_stay` when most documents are unchanged, so the changed keys can be broadcast if small.
    """
    changes = metrics_df.select(
        *DOCUMENT_KEY, "n_rows", copies.cast("int").alias("copies")
    )
    changes, (n_changes, n_duplicated) = materialize_with_metric(
        changes.filter("copies != 1 OR n_rows > 1"),
        F.expr("array(count(*), count_if(n_rows > 1))"),
    )
    if mostly_stay:
        changes = broadcast_if_small(changes, n_changes * NARROW_ROW_BYTES)
    else:
        changes = changes.hint("merge")
    joined_df = skew_join(
        select_with_document_key(docs, row=F.struct("*")),
        changes,
        DOCUMENT_KEY,
        "left",
        True,
    )
    if n_duplicated:
        deduped_df = first_per_key(
            joined_df.filter("n_rows > 1"), DOCUMENT_KEY, [F.to_json("row")]
        )
        joined_df = joined_df.filter("n_rows IS NULL OR n_rows = 1").unionByName(
            deduped_df
        )
    return joined_df.selectExpr("inline(array_repeat(row, coalesce(copies, 1)))")


def sample_per_class(
    df: DataFrame, label_col: str, size: int
) -> tuple[DataFrame, dict]:
    """Return a stratified sample of about `size` rows per class, and the original class counts.

    Smaller classes are kept in full, and rows with a null label are dropped. Sampling hashes all
    other columns, so it is deterministic and rows with a null or shared id are not all selected
    together.
    """
    labelled_df = df.filter(F.col(label_col).isNotNull())
    counts = dict(
        collect_small(
            labelled_df.groupBy(label_col).count(), MAX_CLASSES, f"kinds of {label_col}"
        )
    )
    if not counts:
        return labelled_df, counts
    fractions = F.map_from_arrays(
        F.lit(list(counts)), F.lit([size / n for n in counts.values()])
    )
    normalized_hash = F.pmod(
        F.xxhash64(*df.drop(label_col).columns), F.lit(1 << 52)
    ) / (1 << 52)
    return labelled_df.filter(normalized_hash < fractions[F.col(label_col)]), counts
