"""Filtered, sorted queries and paginated exports of `preconf_txs`, up to 1,000 rows at a time."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sealbook.functions.integers import UINT64
from sealbook.jobs import job
from sealbook.operators.ordered import OrderedGroups
from sealbook.plans.commitments.lifecycle import (
    PRECONF_COLUMNS,
    PRECONF_FACTS,
    read_preconfs,
)
from sealbook.store import Store

# Maximum number of rows in a query result or exported page.
MAX_RESULT_ROWS = 1_000

PAGE_ORDER = ["commitmentindex", "hash"]
TOTAL_ORDER = [*PAGE_ORDER, *(name for name in PRECONF_FACTS if name not in PAGE_ORDER)]


def query_preconfs(
    preconfs: DataFrame,
    filters: Mapping[str, Any] | None = None,
    order: Sequence[Column | str] = (),
    limit: int = MAX_RESULT_ROWS,
) -> DataFrame:
    """Return the top rows matching the equality `filters`, with a 1-based `row_no`.

    Ties in `order` are broken by all other columns, so results are deterministic.
    `limit` is capped at 1,000 rows.
    """
    for name, value in (filters or {}).items():
        preconfs = preconfs.filter(F.col(name) == F.lit(value))
    order = [*order, *TOTAL_ORDER]
    top_rows = preconfs.orderBy(*order).limit(min(limit, MAX_RESULT_ROWS))
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*"
    )


@job
def recent_preconfs(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """List the preconfirmed transactions with the latest target blocks."""
    latest_first = [F.desc_nulls_first("inc_block_number")]
    return query_preconfs(
        read_preconfs(spark, data_dir), order=latest_first, limit=limit
    )


@job
def preconfs_by_bidder(
    spark: SparkSession, data_dir: str, bidder: str | None = None
) -> DataFrame:
    """List a bidder's preconfirmed transactions, defaulting to the bidder with the most rows.

    `total_rows` is the bidder's row count before the 1,000-row limit is applied.
    """
    preconfs = read_preconfs(spark, data_dir)
    bidder_filter = (
        F.col("bidder").isNotNull() if bidder is None else F.col("bidder") == bidder
    )
    counts = preconfs.filter(bidder_filter).groupBy("bidder").count()
    bidder, total = counts.orderBy(F.desc("count"), "bidder").first() or (None, 0)
    return query_preconfs(preconfs, {"bidder": bidder}).selectExpr(
        "row_no", f"{total}L AS total_rows", *PRECONF_COLUMNS
    )


def paginate(preconfs: DataFrame, page_size: int = MAX_RESULT_ROWS) -> DataFrame:
    """Add a 1-based `page_no`, ordering rows by commitment and hash."""
    # Salt with a row hash so that a skewed key can be spread across several tasks.
    salted = preconfs.withColumn("_salt", F.xxhash64(*PRECONF_FACTS))
    numbered = (
        OrderedGroups.of(salted, [], [*PAGE_ORDER, "_salt"]).with_place("place").rows
    )
    return numbered.selectExpr(
        f"place div {page_size} + 1 AS page_no", *preconfs.columns
    )


@job
def preconf_page_export(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export all of `preconf_txs` as JSON in pages of 1,000 rows, and publish a page index.

    Unsigned 64-bit values are written as strings, because many JSON parsers read numbers as
    doubles. The index is built from the exported files; its `pages` metadata holds their path.
    """
    store = Store(spark, store_dir)
    pages = paginate(read_preconfs(spark, data_dir))
    string_casts = {
        name: F.col(name).cast("string")
        for name, dtype in pages.dtypes
        if dtype == UINT64
    }
    export_dir = (store.folder / "exports").fresh("preconf_pages")
    pages.withColumns(string_casts).write.options(
        timeZone="UTC", ignoreNullFields=False
    ).json(export_dir.path)

    key = F.struct(*PAGE_ORDER)
    index = (
        spark.read.schema("page_no bigint, commitmentindex string, hash string")
        .json(export_dir.path)
        .groupBy("page_no")
        .agg(
            F.count("*").alias("row_count"),
            F.min(key).alias("head"),
            F.max(key).alias("tail"),
        )
        .selectExpr(
            "page_no",
            "row_count",
            "head.commitmentindex AS first_commitmentindex",
            "head.hash AS first_hash",
            "tail.commitmentindex AS last_commitmentindex",
            "tail.hash AS last_hash",
        )
    )
    return store.derived("preconf_page_index").replace(index, pages=export_dir.path)
