"""Tests for the models on holdout data and for the detectors on injected anomalies."""

import math
import random
from bisect import bisect_left, bisect_right
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from sealbook.decoding.configs import EventConfig, read_configs
from sealbook.decoding.words import DATA_OFFSET
from sealbook.definitions import build_definition_query
from sealbook.plans.commitments.lifecycle import LIFECYCLE_TABLES
from sealbook.plans.interfaces.inference import infer_configs, infer_event_layouts
from sealbook.plans.models.bid_price import bid_price_model
from sealbook.plans.models.demand import commitment_demand_forecast
from sealbook.plans.models.segments import FEATURES, bidder_segments
from sealbook.plans.models.slash_risk import slash_risk_model
from sealbook.plans.payments.self_dealing import WEIGHTS, wash_bidding_detection
from sealbook.schemas import (
    L1_TRANSACTIONS,
    LOGS,
    OPENED_V1,
    OPENED_V2,
    SEALED,
    SETTLED,
)
from sealbook.sources.tables import read_table
from tests.building import make_data_folder
from tests.comparing import connect_duckdb, collect_rows

OPENED_SQL = f"({build_definition_query('opened_commitments_all')})"


def fetch_rows(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def copy_with_changes(data_dir, target_dir, get_overrides):
    """Copy the lifecycle tables, merging `get_overrides(table, row)` into every row."""
    tables = {}
    for name in LIFECYCLE_TABLES:
        rows = pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
        tables[name] = [row | get_overrides(name, row) for row in rows]
    return make_data_folder(target_dir, **tables)


def area_under_roc(scores_and_labels):
    negative_scores = sorted(score for score, label in scores_and_labels if not label)
    wins = [
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for score, label in scores_and_labels
        if label
    ]
    return sum(wins) / (2 * len(wins) * len(negative_scores))


def slash_examples(data_dir):
    """Return the commitment index, committer, label and training-set flag of each example."""
    unique_key_filter = "QUALIFY count(*) OVER (PARTITION BY commitmentindex) = 1"
    return fetch_rows(
        data_dir,
        f"""SELECT commitmentindex, committer, isslash,
                   s.block_number <= min(s.block_number) OVER ()
                       + 4 * (max(s.block_number) OVER () - min(s.block_number) OVER ()) // 5
            FROM (FROM unopenedcommitmentstored {unique_key_filter}) s
            JOIN (FROM {OPENED_SQL} {unique_key_filter}) USING (commitmentindex)
            JOIN (FROM commitmentprocessed {unique_key_filter}) USING (commitmentindex)
            WHERE isslash IS NOT NULL ORDER BY commitmentindex""",
    )


def test_slash_risk_outperforms_committer_slash_rate_baseline(spark, large_dir, store):
    train_rows = [row for row in slash_examples(large_dir) if row[3]]
    slash_rates = {
        committer: np.mean(
            [row[2] for row in train_rows if committer in (None, row[1])]
        )
        for committer in {None, *(row[1] for row in train_rows)}
    }
    predictions = slash_risk_model(spark, large_dir, store.folder.path).collect()
    auc = area_under_roc([(row.slash_probability, row.isslash) for row in predictions])
    assert auc > area_under_roc(
        [
            (slash_rates.get(row.committer, slash_rates[None]), row.isslash)
            for row in predictions
        ]
    )
    assert store.reports("slash_risk_model").first().area_under_roc == pytest.approx(
        auc, abs=0.01
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_slash_risk_scores_holdout_without_label_leakage(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    predictions = collect_rows(slash_risk_model(spark, data_dir))
    holdout_rows = [row[:3] for row in slash_examples(data_dir) if not row[3]]
    assert [row[:3] for row in predictions] == holdout_rows
    assert all(0 <= row[3] <= 1 for row in predictions)
    holdout_keys = {row[0] for row in predictions}

    def flip_holdout_label(table, row):
        is_holdout = table == SETTLED and row["commitmentindex"] in holdout_keys
        return {"isslash": not row["isslash"]} if is_holdout else {}

    rerun_predictions = collect_rows(
        slash_risk_model(
            spark, copy_with_changes(data_dir, tmp_path, flip_holdout_label)
        )
    )
    assert [row[3] for row in rerun_predictions] == pytest.approx(
        [row[3] for row in predictions], rel=1e-9
    )


def test_slash_risk_handles_training_data_without_slashes(spark, sample_dir, tmp_path):
    no_slashes_dir = copy_with_changes(
        sample_dir,
        tmp_path,
        lambda table, _: {"isslash": False} if table == SETTLED else {},
    )
    assert all(
        0 <= row.slash_probability < 0.01
        for row in slash_risk_model(spark, no_slashes_dir).collect()
    )


def bid_examples(data_dir):
    """Return the training and holdout rows as (commitment index, transaction hash, log bid)."""
    rows = fetch_rows(
        data_dir,
        f"""SELECT commitmentindex, txnhash, ln(bid::DOUBLE), dispatchtimestamp FROM {OPENED_SQL}
            WHERE bid > 0 AND commitmentindex || txnhash || dispatchtimestamp IS NOT NULL
            ORDER BY commitmentindex, txnhash""",
    )
    cutoff = sorted(row[3] for row in rows)[math.ceil(4 * len(rows) / 5) - 1]
    return [row[:3] for row in rows if row[3] <= cutoff], [
        row[:3] for row in rows if row[3] > cutoff
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_bid_predictions_outperform_median_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_rows, holdout_rows = bid_examples(data_dir)
    median = np.median([row[2] for row in train_rows])
    mae = np.mean(
        [abs(row[2] - row[3]) for row in bid_price_model(spark, data_dir).collect()]
    )
    assert mae <= 0.75 * np.mean([abs(row[2] - median) for row in holdout_rows])


def test_bid_predictions_do_not_depend_on_holdout_bids(spark, awkward_dir, tmp_path):
    predictions = collect_rows(bid_price_model(spark, awkward_dir))
    holdout_keys = [row[:2] for row in bid_examples(awkward_dir)[1]]
    assert [row[:2] for row in predictions] == holdout_keys
    assert all(math.isfinite(row[3]) for row in predictions)

    def override_holdout_bid(table, row):
        is_holdout = (row.get("commitmentindex"), row.get("txnhash")) in holdout_keys
        return {"bidamt" if table == OPENED_V2 else "bid": 5} if is_holdout else {}

    rerun_predictions = collect_rows(
        bid_price_model(
            spark, copy_with_changes(awkward_dir, tmp_path, override_holdout_bid)
        )
    )
    assert [row[3] for row in rerun_predictions] == pytest.approx(
        [row[3] for row in predictions], rel=1e-9
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir", "awkward_dir"])
def test_segments_are_compact(spark, request, store, tables):
    data_dir = request.getfixturevalue(tables)
    expected = fetch_rows(
        data_dir,
        f"""SELECT bidder, ln(count(*)), avg(ln(bid::DOUBLE)), avg(ln(length::DOUBLE))
            FROM (SELECT *, decayendtimestamp - decaystarttimestamp AS length FROM {OPENED_SQL})
            WHERE bidder IS NOT NULL AND bid > 0 AND length BETWEEN 1 AND 3600000
            GROUP BY bidder ORDER BY bidder""",
    )
    actual = collect_rows(
        bidder_segments(spark, data_dir, store.folder.path),
        "bidder",
        *FEATURES,
        "segment",
    )
    features = np.array([row[1:4] for row in actual])
    segments = np.array([row[4] for row in actual])
    assert features == pytest.approx(np.array([row[1:] for row in expected]))

    scaled_features = (features - features.mean(axis=0)) / np.maximum(
        features.std(axis=0), 1e-6
    )
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    assert squared_distances.min(axis=1).sum() <= 0.6 * (scaled_features**2).sum()
    segment_sizes = collect_rows(
        store.derived("bidder_segment_centres").read(), "segment", "bidders"
    )
    assert segment_sizes == list(enumerate(np.bincount(segments)))


def test_forecast_outperforms_constant_baseline_without_holdout_leakage(
    spark, large_dir, store, tmp_path
):
    forecast_df = commitment_demand_forecast(spark, large_dir, store.folder.path)
    metrics = store.reports("demand_forecast").first()
    assert metrics.squared_error < metrics.baseline_squared_error
    (last_hour,) = fetch_rows(
        large_dir, f"SELECT max(block_number) // 1800 FROM {SEALED}"
    )[0]
    assert collect_rows(
        forecast_df.filter("actual > 0"), "committer", "hour_no", "actual"
    ) == fetch_rows(
        large_dir,
        f"""SELECT committer, block_number // 1800 AS hour, count(*) FROM {SEALED}
            WHERE committer IS NOT NULL AND hour BETWEEN {last_hour - 48} AND {last_hour - 1}
            GROUP BY ALL ORDER BY ALL""",
    )

    def override_holdout_committer(table, row):
        is_holdout = table == SEALED and row["block_number"] // 1800 >= last_hour - 48
        return {"committer": "new"} if is_holdout else {}

    rerun_predictions = collect_rows(
        commitment_demand_forecast(
            spark, copy_with_changes(large_dir, tmp_path, override_holdout_committer)
        )
    )
    assert len(rerun_predictions) == 24 * 48
    assert [row[3] for row in rerun_predictions] == pytest.approx(
        [row[3] for row in collect_rows(forecast_df)]
    )


def test_forecast_matches_constant_demand(spark, tmp_path):
    sealed_commitments = [
        {"block_number": 900 * n, "hash": "h", "committer": "c"} for n in range(2 * 80)
    ]
    forecast_df = commitment_demand_forecast(
        spark, make_data_folder(tmp_path, **{SEALED: sealed_commitments})
    )
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx([2] * 48)


def test_forecast_is_robust_to_single_demand_spike(spark, tmp_path):
    blocks = [900 * n for n in range(2 * 800)] + [900 * 1_200] * 800
    sealed_commitments = [{"block_number": block, "committer": "c"} for block in blocks]
    forecast_df = commitment_demand_forecast(
        spark, make_data_folder(tmp_path, **{SEALED: sealed_commitments})
    )
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx(
        [2] * 48, rel=0.3
    )


def test_injected_self_dealer_scores_highest_on_every_signal(spark, tmp_path):
    rng = random.Random(0)
    tables = {name: [] for name in LIFECYCLE_TABLES}
    bids = [(f"b{rng.randrange(12)}", f"c{rng.randrange(5)}", 9, 1) for _ in range(900)]
    bids += [("b0", "c0", 1, 30)] * 150
    for index, (bidder, committer, delay_limit, bid_multiplier) in enumerate(bids):
        event = {
            "block_number": index,
            "hash": f"0x{index}",
            "commitmentindex": str(index),
        }
        bid_fields = {
            "decaystarttimestamp": 0,
            "decayendtimestamp": 10,
            "txnhash": str(index),
        }
        bid_fields |= {
            "dispatchtimestamp": rng.randrange(delay_limit),
            "bid": bid_multiplier * rng.randrange(50, 200),
        }
        tables[OPENED_V1].append(event | bid_fields | {"bidder": bidder})
        tables[SEALED].append(event | {"committer": committer})
        tables[SETTLED].append(event)
        tables[L1_TRANSACTIONS].append(event)
    payments = [
        {"chain": "l1", "from_addr": payer, "to_addr": payee, "value_wei": 1}
        for payer, payee in (("c0", "go-between"), ("go-between", "b0"), ("c1", "b1"))
    ]
    scores_df = wash_bidding_detection(
        spark, make_data_folder(tmp_path, raw_txs=payments, **tables)
    )
    first, second = scores_df.orderBy("score", ascending=False).take(2)
    assert (first.bidder, first.committer, first.funding_hops) == ("b0", "c0", 2)
    assert (first.exclusivity, first.timing, first.pricing) == (1, 1, 1)
    assert first.score > 0.8 and second.score < 0.5


def test_self_dealing_signals_stay_between_0_and_1(spark, awkward_dir):
    signals = collect_rows(
        wash_bidding_detection(spark, awkward_dir), *WEIGHTS, "score"
    )
    assert signals and all(0 <= value <= 1 for row in signals for value in row)


def test_infers_known_event_layouts_from_logs(spark, sample_dir):
    def get_layout(config):
        sorted_params = sorted(config.parameters, key=lambda param: param.offset)
        return [
            (
                param.offset < DATA_OFFSET,
                "integer" if "int" in param.kind else param.kind,
            )
            for param in sorted_params
        ]

    inferred_configs = {
        row[1:3]: row
        for row in infer_configs(read_table(spark, sample_dir, LOGS)).collect()
    }
    known_configs = [
        cfg
        for cfg in read_configs(spark, sample_dir)
        if (cfg.chain, cfg.topic0) in inferred_configs
    ]
    assert len(known_configs) >= 14
    for config in known_configs:
        inferred = inferred_configs[config.chain, config.topic0]
        assert get_layout(EventConfig.parse(*inferred[:5])) == get_layout(
            config
        ), config.event_name
        assert inferred.decoded_share > 0.9


def test_infers_layouts_only_for_unconfigured_events(spark, awkward_dir):
    expected = fetch_rows(
        awkward_dir,
        f"SELECT chain, topic0, logs FROM ({build_definition_query('unconfigured_events')}) "
        "WHERE topic0 IS NOT NULL ORDER BY ALL",
    )
    assert (
        collect_rows(infer_event_layouts(spark, awkward_dir), "chain", "topic0", "logs")
        == expected
    )
