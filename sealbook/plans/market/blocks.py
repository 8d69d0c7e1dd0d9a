"""L1 block reports: builder market share, bid competition and bundle inclusion."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.functions.hexadecimal import bytes_to_text, clean_hash, hex_to_bytes
from sealbook.functions.integers import UINT64, exact_sum, sum_or_zero
from sealbook.functions.times import utc_day
from sealbook.jobs import job
from sealbook.operators.joins import skew_join
from sealbook.operators.keys import top_per_key
from sealbook.plans.commitments.lifecycle import (
    OPENING_KEY,
    read_opened_commitments,
    read_preconfs,
)
from sealbook.plans.ingest.l1 import filter_l1_transactions
from sealbook.schemas import TRANSACTIONS
from sealbook.scratch import materialize
from sealbook.sources.tables import read_table


def builder_name(graffiti: Column) -> Column:
    """Decode builder graffiti to trimmed, ASCII-lowercased text, or `(unknown)` if unreadable."""
    text = F.btrim(bytes_to_text(hex_to_bytes(graffiti)), F.lit(" \0"))
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.nullif(lowercased, F.lit("")), F.lit("(unknown)"))


@job
def builder_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each block builder's daily share of the preconfirmed transactions."""
    builders = materialize(
        read_preconfs(spark, data_dir)
        .filter("date IS NOT NULL")
        .groupBy(
            utc_day("date").alias("day"),
            builder_name(F.col("builder_graffiti")).alias("builder"),
        )
        .agg(
            F.count("*").alias("preconfs"),
            F.count_distinct("hash").alias("transactions"),
            F.count_if("isslash").alias("slashed"),
            sum_or_zero("bid_eth").alias("bid_eth"),
        )
    )
    daily_totals = builders.groupBy("day").agg(F.sum("preconfs").alias("of_day"))
    return skew_join(builders, daily_totals, ["day"]).selectExpr(
        *builders.columns, "preconfs / of_day AS share"
    )


@job
def block_bid_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the bid depth, top bid and runner-up bid for each target L1 block."""
    per_bidder = materialize(
        read_opened_commitments(spark, data_dir)
        .dropna(subset=["blocknumber", "bidder", "bid"])
        .groupBy("blocknumber", "bidder")
        .agg(
            F.count("*").alias("commitments"),
            exact_sum("bid").alias("bid_wei"),
            F.max("bid").alias("best_bid"),
        )
    )
    bid_depth = per_bidder.groupBy("blocknumber").agg(
        F.sum("commitments").alias("commitments"),
        F.count("*").alias("bidders"),
        F.sum("bid_wei").alias("bid_wei"),
    )
    top_bids = (
        top_per_key(per_bidder, ["blocknumber"], [F.desc("best_bid"), "bidder"], 2)
        .groupBy("blocknumber")
        .agg(
            F.min_by("bidder", "_place").alias("top_bidder"),
            F.max("best_bid").alias("top_bid"),
            F.expr("max(IF(_place = 2, best_bid, NULL)) AS runner_up_bid"),
        )
    )
    return bid_depth.join(top_bids, "blocknumber")


def bundle_members(txnhash: Column) -> Column:
    """Split a comma-separated list into distinct hashes, normalized to the on-chain format."""
    raw_hashes = F.filter(
        F.split(txnhash, ","), lambda raw_hash: F.trim(raw_hash) != ""
    )
    return F.array_distinct(F.transform(raw_hashes, clean_hash))


@job
def bundle_inclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check L1 inclusion of multi-transaction commitments, which `preconf_txs` drops."""
    # A bundle's hash list can be long, so use a digest as the join key to reduce shuffle size.
    digest = F.unhex(F.sha2(F.to_json(F.array(*OPENING_KEY)), 256))
    bundles = materialize(
        read_opened_commitments(spark, data_dir)
        .filter(F.col("txnhash").contains(","))
        .select(*OPENING_KEY, "blocknumber", digest.alias("bundle"))
    )
    member_hashes = bundle_members(F.col("txnhash"))
    members = bundles.select(
        "bundle", "blocknumber", F.explode(member_hashes).alias("hash")
    )
    l1_transactions = filter_l1_transactions(
        read_table(spark, data_dir, TRANSACTIONS)
    ).select("hash", F.col("block_number").cast(UINT64).alias("blocknumber"))

    bundle_stats = bundles.withColumn("members", F.size(member_hashes).cast("long"))
    for count_col, join_keys in (
        ("found", ["hash"]),
        ("on_target", ["hash", "blocknumber"]),
    ):
        matched = skew_join(
            members, l1_transactions.select(*join_keys).distinct(), join_keys, "semi"
        )
        counts = matched.groupBy("bundle").agg(F.count("*").alias(count_col))
        bundle_stats = bundle_stats.join(counts, "bundle", "left").fillna(
            0, [count_col]
        )
    return bundle_stats.selectExpr(
        *OPENING_KEY,
        "members",
        "found",
        "on_target",
        "members > 0 AND members = on_target AS fulfilled",
    )
