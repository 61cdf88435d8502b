import math
import random
from collections import Counter

import pytest

from cupel.llm.mixing import (
    materialize_mixture,
    plan_mixture,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    words_of,
)
from tests.support import get_executed_plan

SOURCES = ["hot", "b", "hot", "Z", "hot", "é", None, "hot", "\U0001f600", "～"]


def compute_expected_targets(source_sizes: Counter, share: float) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(names)}
    targets = {}
    while True:
        remaining_budget = share * source_sizes.total() - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [
            name
            for name, allocation in allocations.items()
            if allocation > 2 * source_sizes[name]
        ]
        if not over_cap:
            return targets | allocations
        for name in over_cap:
            targets[name] = 2 * source_sizes[name]
            del weights[name]


@pytest.mark.parametrize("share", [0.3, 1.5, 2.5])
def test_each_source_is_sampled_within_one_document_of_target(spark, share):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *["w " * int(rng.lognormvariate(3, 0.7)) for _ in range(2000)],
    ]
    docs_df = create_documents_df(spark, texts, SOURCES)
    rows = plan_mixture(
        docs_df, round_robin_weights([3, 1, 2]), total_share=share
    ).collect()

    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        assert (
            row.size == len(words_of(row.text)) and row.taken == row.size * row.copies
        )
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = compute_expected_targets(source_sizes, share)
    assert len(rows) == len(texts)
    assert all(
        abs(sampled_sizes[name] - target) <= max_doc_sizes[name]
        for name, target in targets.items()
    )
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        sampling_rate = row.target / row.source_size
        assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate)


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = create_documents_df(spark, ["w w w"] * 200, "abc")
    weighting = weights_by_name({"a": 5, "b": 1})
    plan_df = plan_mixture(docs_df, weighting, total_share=0.6)
    copies = collect_sorted_by_id(plan_df, "copies")
    assert copies == collect_sorted_by_id(
        plan_mixture(docs_df.repartition(7), weighting, total_share=0.6), "copies"
    )
    assert copies != collect_sorted_by_id(
        plan_mixture(docs_df, weighting, total_share=0.6, seed=1), "copies"
    )
    assert (set(copies[0::3]), set(copies[1::3]), set(copies[2::3])) == (
        {1, 2},
        {0, 1},
        {0},
    )

    mixture_df = materialize_mixture(plan_df)
    expected = [
        (doc_id, n) for doc_id, count in enumerate(copies) for n in range(count)
    ]
    assert sorted(collect_sorted_by_id(mixture_df, "doc_id", "copy_no")) == expected
    assert not any(
        name in get_executed_plan(mixture_df)
        for name in ("Python", "MapInArrow", "Pandas")
    )


def test_source_without_words_is_not_sampled(spark):
    plan_df = plan_mixture(
        create_documents_df(spark, [None, "a b"], "ab"), round_robin_weights([1])
    )
    assert collect_sorted_by_id(plan_df, "target", "copies") == [(0, 0), (2, 1)]
