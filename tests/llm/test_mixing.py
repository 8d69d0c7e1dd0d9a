import math
import re
from collections import Counter, defaultdict

import pytest

from sealbook.llm.mixing import mix_sources, plan_mix, assign_round_robin_weights
from sealbook.llm.queries import source_mix
from sealbook.llm.tables import DOCUMENTS
from sealbook.operators.frames import from_records
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    records,
    table,
)


def reference_targets(sizes):
    """Allocate 150% of the total word count across sources using round-robin weights 5, 2, 1.

    Each source is capped at twice its size, and the excess is redistributed until none remains.
    """
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: [5, 2, 1][i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sizes if source not in capped]
        allocations = {
            s: budget * weights[s] / sum(map(weights.get, uncapped)) for s in uncapped
        }
        newly_capped = {
            s: 2 * sizes[s] for s in uncapped if allocations[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def assert_mixes(plan_rows, docs):
    """Check a mix plan against the reference targets. `docs` holds (doc_id, text, source) tuples."""
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in docs
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in plan_rows) == Counter(
        doc_sizes
    )
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows, rate = by_source[source], target / sizes[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - target) < max(
            row.size for row in rows
        )


def test_mix_approximates_source_targets_regardless_of_partitioning(
    spark, sample_dir, request
):
    plan_rows = source_mix(spark, sample_dir).collect()
    docs = records(sample_dir, DOCUMENTS)
    assert_mixes(
        plan_rows, [(row["doc_id"], row["text"], row["source"]) for row in docs]
    )
    request.getfixturevalue("no_broadcasts")
    assert sorted(source_mix(spark, sample_dir).collect()) == sorted(plan_rows)


def test_mixes_edge_case_rows_without_python_udfs(recording_session):
    session, recorded_plans = recording_session({})
    docs_df = make_edge_case_documents(session)
    plan_df = plan_mix(docs_df, assign_round_robin_weights(docs_df, [5, 2, 1]), 1.5, 2)
    assert_mixes(
        plan_df.collect(), {(row[0], row[1], row[3]) for row in EDGE_CASE_DOCUMENTS}
    )
    assert recorded_plans and not re.search(
        "Python|Arrow|NestedLoop",
        "".join([*recorded_plans, get_physical_plan(plan_df)]),
    )


def test_mix_matches_planned_counts_and_varies_with_seed(spark):
    sources = ["hot"] * 300 + ["rare"] * 10 + ["unlisted"] * 10
    rows = [(doc_id, "one two", None, source) for doc_id, source in enumerate(sources)]
    docs_df = table(spark, DOCUMENTS, [*rows, (-1, None, None, "blank")])
    weight_rows = [("hot", 1), ("rare", 1), ("rare", 1), ("blank", 1), (None, None)]
    weights_df = from_records(
        spark,
        ({"source": s, "weight": w} for s, w in weight_rows),
        "source string, weight int",
    )
    mixed_rows = collect_rows(
        mix_sources(docs_df, weights_df, 0.5, 3), "doc_id", "source"
    )
    assert Counter(source for _, source in mixed_rows) == {"hot": 130, "rare": 30}
    reseeded_rows = (
        plan_mix(docs_df, weights_df, 0.5, 3, seed=1).filter("copies > 0").collect()
    )
    assert sum(row.copies for row in reseeded_rows) == len(mixed_rows)
    assert {row.doc_id for row in reseeded_rows} != {doc_id for doc_id, _ in mixed_rows}


def test_empty_input_returns_empty_mix_plan(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, assign_round_robin_weights(docs_df, [1])).collect() == []
