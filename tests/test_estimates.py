"""Test approximate aggregations against exact results."""

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import pytest

from sealbook.definitions import build_definition_query
from sealbook.functions.times import DAY_MS, YEAR_10000_MS
from sealbook.plans.market.estimates import (
    approx_active_senders,
    approx_bid_quantiles,
    heavy_hitter_topics,
    provider_tx_overlap,
)
from tests.building import make_data_folder
from tests.comparing import connect_duckdb


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Build a dataset whose cardinality exceeds every sketch's capacity, forcing approximation."""
    numbers = range(150_000)
    return make_data_folder(
        tmp_path_factory.mktemp("crowded"),
        raw_txs=[
            {
                "chain": "l1",
                "hash": str(n),
                "from_addr": str(n % 99_991),
                "timestamp": n * 5_000,
            }
            for n in numbers
        ],
        raw_logs=[
            {
                "chain": "l1",
                "topic1": "in" if n % 200 == 0 else "out" if n % 251 == 1 else str(n),
            }
            for n in numbers
        ],
        unopenedcommitmentstored=[
            {"commitmentindex": str(index), "committer": committer}
            for committer, indexes in {"a": [0, 1, 2], "b": [2, 3], "c": [4]}.items()
            for index in indexes
        ],
        openedcommitmentstored=[
            {
                "commitmentindex": str(n % 5),
                "txnhash": str(n),
                "bid": n**3,
                "dispatchtimestamp": 0,
            }
            for n in numbers
        ],
    )


@pytest.fixture(params=["large_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_grouped(data_dir, query):
    """Run a DuckDB query and collect its last column into lists keyed by the other columns."""
    groups = defaultdict(list)
    with connect_duckdb(data_dir) as connection:
        for *key, value in connection.sql(query).fetchall():
            groups[tuple(key)].append(value)
    return dict(groups)


def to_epoch_day(day):
    return (day - dt.date(1970, 1, 1)).days


def test_distinct_sender_estimates_are_within_5_percent(spark, data_dir):
    txs_by_chain_day = fetch_grouped(
        data_dir,
        f"""SELECT chain, timestamp::BIGINT // {DAY_MS}, [hash, from_addr]
            FROM raw_txs WHERE timestamp < {YEAR_10000_MS}""",
    )
    estimates = approx_active_senders(spark, data_dir).collect()
    assert sorted((row.chain, to_epoch_day(row.day)) for row in estimates) == sorted(
        txs_by_chain_day
    )
    for chain, day, *estimated_counts in estimates:
        daily_txs = txs_by_chain_day[chain, to_epoch_day(day)]
        weekly_txs = [
            row
            for lag in range(7)
            for row in txs_by_chain_day.get((chain, to_epoch_day(day) - lag), [])
        ]
        exact_counts = [
            len({row[i] for row in rows})
            for rows, i in ((daily_txs, 0), (daily_txs, 1), (weekly_txs, 1))
        ]
        assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_bid_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    bids_by_day = fetch_grouped(
        data_dir,
        f"""SELECT dispatchtimestamp::BIGINT // {DAY_MS}, bid::DOUBLE / 1e18
            FROM ({build_definition_query("opened_commitments_all")})
            WHERE bid IS NOT NULL AND dispatchtimestamp < {YEAR_10000_MS} ORDER BY bid""",
    )
    estimates = approx_bid_quantiles(spark, data_dir).collect()
    assert len(estimates) == 4 * len(bids_by_day)
    for day, percentile, count, estimate in estimates:
        bids = bids_by_day[(to_epoch_day(day),)]
        lower_bound = bids[max(1, math.floor((percentile - 0.5) * len(bids) / 100)) - 1]
        upper_bound = bids[
            min(len(bids), math.ceil((percentile + 0.5) * len(bids) / 100) + 1) - 1
        ]
        assert count == len(bids) and lower_bound * (
            1 - 1e-9
        ) <= estimate <= upper_bound * (1 + 1e-9)


def test_finds_all_heavy_hitters_and_excludes_infrequent_topics(spark, data_dir):
    query = "SELECT chain, topic1, 1 FROM raw_logs WHERE topic1 IS NOT NULL"
    counts = {key: len(rows) for key, rows in fetch_grouped(data_dir, query).items()}
    totals = defaultdict(int)
    for (chain, _), count in counts.items():
        totals[chain] += count
    heavy_hitters = {
        row[:2]: row[2:] for row in heavy_hitter_topics(spark, data_dir).collect()
    }
    assert {
        key for key, count in counts.items() if 200 * count >= totals[key[0]]
    } <= set(heavy_hitters)
    for key, (estimate, total) in heavy_hitters.items():
        assert total == totals[key[0]] and 250 * counts[key] >= total
        assert abs(estimate - counts[key]) <= total / 1_000


def test_overlap_error_is_within_3_percent_of_union_size(spark, data_dir):
    hashes_by_committer = fetch_grouped(
        data_dir,
        f"""SELECT committer, txnhash
            FROM unopenedcommitmentstored
            JOIN ({build_definition_query("all_openings")}) USING (commitmentindex)
            WHERE committer IS NOT NULL AND txnhash IS NOT NULL""",
    )
    tx_sets = {
        committer: set(hashes) for (committer,), hashes in hashes_by_committer.items()
    }
    estimates = provider_tx_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(tx_sets), 2)
    )
    for a, b, union_size, intersection_size in estimates:
        exact_counts = [len(tx_sets[a] | tx_sets[b]), len(tx_sets[a] & tx_sets[b])]
        assert 0 <= intersection_size <= union_size
        assert [union_size, intersection_size] == pytest.approx(
            exact_counts, abs=max(1, 0.03 * exact_counts[0])
        )
