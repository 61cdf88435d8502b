import random
from collections import Counter, defaultdict

import pytest

from cupel.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, create_documents_df
from tests.support import create_df, get_executed_plan


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_are_balanced_despite_source_skew_and_duplicates(spark, shards):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *["é" * rng.randrange(200) for _ in range(600)],
        *["copy " * 30] * 300,
    ]
    docs_df = create_documents_df(spark, texts, ["hot", "hot", "a", "b", None])
    sharded_df = assign_shards(docs_df, ["source", "lang", "n_chars"], shards=shards)
    rows = collect_sorted_by_id(sharded_df, "size", "shard", "slot")
    assert [size for size, _, _ in rows] == [
        len((text or "").encode()) + 8 for text in texts
    ]

    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for size, shard, slot in rows:
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert sorted(shard_sizes) == list(range(shards))
    assert all(
        abs(size - shard_sizes.total() / shards) <= max(rows)[0]
        for size in shard_sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert not any(
        name in get_executed_plan(sharded_df)
        for name in ("Python", "MapInArrow", "Pandas")
    )


def test_splits_at_weighted_median_of_widest_dimension(spark):
    """The points form two narrow bands in y, so the first split separates them and later splits use x."""
    rng = random.Random(2)
    points = [
        (n, "t" * rng.randrange(50), 100.0 * (n % 2) + rng.random(), rng.random())
        for n in range(200)
    ]
    total_bytes = sum(len(point[1]) + 8 for point in points)
    spans = [
        max(p[axis] for p in points) - min(p[axis] for p in points) for axis in (2, 3)
    ]

    def compute_expected_shards(
        subset: list, first_shard: int, n_shards: int, byte_offset: int
    ) -> dict[int, int]:
        if n_shards == 1:
            return {point[0]: first_shard for point in subset}
        widths = [
            (max(p[a] for p in subset) - min(p[a] for p in subset)) / spans[a - 2]
            for a in (2, 3)
        ]
        subset = sorted(subset, key=lambda point: point[2 + widths.index(max(widths))])
        offsets = [
            byte_offset + sum(len(point[1]) + 8 for point in subset[:n])
            for n in range(len(subset) + 1)
        ]
        half = n_shards // 2
        split = min(
            range(len(offsets)),
            key=lambda n: (
                abs(offsets[n] - total_bytes * (first_shard + half) // 8),
                -n,
            ),
        )
        left = compute_expected_shards(subset[:split], first_shard, half, byte_offset)
        return left | compute_expected_shards(
            subset[split:], first_shard + half, half, offsets[split]
        )

    docs_df = create_df(spark, "doc_id long, text string, y double, x double", *points)
    sharded_df = assign_shards(docs_df, ["y", "x"], target_bytes=total_bytes // 8 + 1)
    assert dict(
        enumerate(collect_sorted_by_id(sharded_df, "shard"))
    ) == compute_expected_shards(points, 0, 8, 0)


def test_handles_nulls_non_finite_values_and_oversized_document(spark, tmp_path):
    values = [None, float("nan"), float("inf"), -1.7e308, 1.7e308, 0.0]
    rows = [
        (n, "t" * (100_000 if n == 3 else 1), value) for n, value in enumerate(values)
    ]
    docs_df = create_df(spark, "doc_id long, text string, score double", *rows, rows[0])
    write_shards(assign_shards(docs_df, ["score"], shards=3), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_by_id(stored_df, "doc_id") == [0, 0, 1, 2, 3, 4, 5]
    assert len(set(collect_sorted_by_id(stored_df, "shard", "slot"))) == 7
