import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from cupel.llm import census
from cupel.llm.batches import rebatch_by_key
from cupel.llm.census import find_duplicate_key_records, tree_sum_partitions
from cupel.llm.documents import KEY_COLUMNS, annotate, key_columns
from cupel.llm.spreading import replicate_to_cells, with_exclusive_prefix_sum
from cupel.llm.words import split_exact_words
from tests.llm.corpus import words_of
from tests.support import LARGE_TABLE_CONF, assert_rows_equal, create_df


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"ab\0é😀 \n\x0b\x1c ", "a" * 7, "a" * 31])).map(
            "".join
        )
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_exact_words(pa.array(texts, pa.string()))
    expected_words = [word for text in texts for word in words_of(text)]
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts]
    pairs = set(zip(expected_words, words.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(expected_words)) == len(set(words.hashes.tolist()))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6)), st.integers(1, 5), st.integers(1, 5))
def test_rebatch_by_key_does_not_split_groups(keys, batch_rows, min_rows):
    keys.sort()
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", min_rows)
    ]
    assert sum(rebatched, []) == keys
    assert all(
        len(batch) >= min_rows and batch[-1] != next_batch[0]
        for batch, next_batch in pairwise(rebatched)
    )


def test_duplicate_keys_require_distinct_records(spark):
    rng = random.Random(1)
    record_dtype = np.dtype([("key", "<i8"), ("owner", "<i8")])
    keys = [rng.getrandbits(64) - 2**63 for _ in range(400)]
    rows = [(rng.choice(keys), rng.randrange(2)) for _ in range(600)]
    rows += [(keys[0], owner) for owner in range(300)]

    def to_records(batch):
        return np.array(
            [(row["key"], row["owner"]) for row in batch.to_pylist()], record_dtype
        )

    df = create_df(
        spark, "key long, owner long, text string", *[(*row, "") for row in rows]
    )
    owner_counts = Counter(key for key, _ in set(rows))
    duplicates_df = find_duplicate_key_records(
        df.repartition(4), to_records, record_dtype
    )
    assert_rows_equal(
        duplicates_df.distinct(), {row for row in rows if owner_counts[row[0]] > 1}
    )


@pytest.mark.parametrize("tasks", [1, 4])
def test_rare_duplicate_keys_require_a_flagged_record(spark, tasks):
    rng = random.Random(2)
    record_dtype = np.dtype([("key", "<i8"), ("owner", "<i8"), ("flag", "?")])
    # Adjacent keys differ only in their least significant bits.
    keys = [(high << 60) + low for high in range(-8, 8) for low in range(20)]
    rows = [
        (key, n, rng.random() < 0.3) for key in keys for n in range(rng.randint(1, 4))
    ]
    rng.shuffle(rows)

    def to_records(batch):
        return np.array(
            [tuple(row.values())[:3] for row in batch.to_pylist()], record_dtype
        )

    schema = "key long, owner long, flag boolean, text string"
    df = create_df(spark, schema, *[(*row, "") for row in rows]).repartition(tasks)
    expected_keys = {key for key, owner, _ in rows if owner} & {
        key for key, _, flag in rows if flag
    }
    duplicates_df = find_duplicate_key_records(
        df, to_records, record_dtype, flag="flag"
    )
    assert_rows_equal(duplicates_df, [row for row in rows if row[0] in expected_keys])


def test_block_count_does_not_grow_with_shuffle_partitions(
    spark, configure, monkeypatch
):
    record_dtype = np.dtype([("key", "<i8")])
    block_counts = []
    df = create_df(spark, "text string", ("",))
    original_repartition = type(df).repartition

    def repartition_spy(blocks_df, *args):
        block_counts.append(blocks_df.count())
        return original_repartition(blocks_df, *args)

    def to_records(_):
        return (
            np.random.default_rng(3)
            .integers(-(2**63), 2**63, 10_000)
            .view(record_dtype)
        )

    monkeypatch.setattr(type(df), "repartition", repartition_spy)
    for num_partitions in (8, 200):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        find_duplicate_key_records(df, to_records, record_dtype, text_bytes=5_000_000)
    assert block_counts == [10, 10]


@pytest.mark.parametrize("buckets", [100, 100_000])
def test_hot_key_is_distributed_evenly_regardless_of_bucket_count(buckets):
    record_dtype = np.dtype([("key", "<i8"), ("owner", "<i8")])
    records_per_range = Counter()

    def generate_skewed_records(batch):
        records = np.zeros(300, record_dtype)
        rng = np.random.default_rng(batch["task"][0].as_py())
        records["key"][100:] = rng.integers(-(2**63), 2**63, 200)
        records["owner"] = range(300)
        return records

    for task in range(20):
        batch = pa.record_batch({"task": [task], "text": [""]})
        for blocks in census._bucket_records(generate_skewed_records, buckets, [batch]):
            for bucket, *payloads in zip(*blocks.to_pydict().values(), strict=True):
                records_per_range[bucket * 100 // buckets] += (
                    sum(map(len, payloads)) // record_dtype.itemsize
                )
    assert records_per_range.total() == 6000 and max(records_per_range.values()) < 120


def test_tree_sum_aggregates_counts_across_partitions(spark):
    def count_partition(batches):
        ids = np.concatenate([batch["id"] for batch in batches])
        return np.bincount(ids // 2, minlength=30_000)

    total = tree_sum_partitions(
        spark.range(40_000).repartition(5), count_partition, 30_000
    )
    assert total.tolist() == [2] * 20_000 + [0] * 10_000


def test_prefix_sum_spans_range_partitions_of_skewed_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    totals = Counter()
    expected = []
    for position in range(500):
        group = rng.choice(["hot", "hot", "hot", "a", None])
        weight = rng.randrange(9)
        expected.append((group, position, weight, totals[group]))
        totals[group] += weight
    df = create_df(
        spark, "name string, place int, weight int", *[row[:3] for row in expected]
    )
    assert_rows_equal(
        with_exclusive_prefix_sum(df, ["name"], ["place"], "weight", "before"), expected
    )


def test_duplicate_row_numbering_is_distributed_across_tasks(spark, configure):
    configure({**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": False})
    configure({"spark.sql.shuffle.partitions": 32})
    row_counts = {None: 2000, 1: 7, 2: 6, 3: 1}
    rows = [
        (doc_id, None) for doc_id, count in row_counts.items() for _ in range(count)
    ]
    docs_df = create_df(spark, "doc_id long, text string", *rows)
    counts_df = docs_df.select(*key_columns()).groupBy(*KEY_COLUMNS).count()
    output_columns = {
        "number": "repeat_no",
        "rows": "count",
        "task": spark_partition_id(),
    }
    numbered_rows = (
        annotate(docs_df, counts_df, output_columns, numbered=True)
        .drop("text")
        .collect()
    )
    expected = [
        (doc_id, n, count) for doc_id, count in row_counts.items() for n in range(count)
    ]
    assert_rows_equal([row[:-1] for row in numbered_rows], expected)
    assert max(Counter(row.task for row in numbered_rows).values()) < len(rows) / 4


def test_each_probe_and_indexed_row_share_exactly_one_bounded_cell(spark):
    df = spark.range(90).selectExpr(
        "id",
        "0 block",
        "id < 60 indexed",
        "id >= 20 probes",
        "60 n_indexed",
        "70 n_probing",
    )
    cells = defaultdict(list)
    for row in replicate_to_cells(df, "block", "id", 10).collect():
        cells[row.cell].append(row)
    pairs = [(a, b) for cell in cells.values() for a in cell for b in cell]
    candidate_pairs = [(a.id, b.id) for a, b in pairs if a.indexed and b.probes]
    assert sorted(candidate_pairs) == [(a, b) for a in range(60) for b in range(20, 90)]
    assert max(map(len, cells.values())) < 40
