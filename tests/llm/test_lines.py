import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import lines as operator
from cupel.llm.lines import EditTolerance, remove_similar_lines, within_edit_distance
from cupel.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    words_of,
)


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Check by brute force whether the edit distance is at most ``max_edits``."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or not max_edits:
        return max(len(a), len(b)) <= max_edits
    return any(
        is_within_edit_distance(a[n:], b[m:], max_edits - 1)
        for n, m in ((1, 1), (1, 0), (0, 1))
    )


def add_typos(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos, n_deleted, n_inserted = rng.randint(0, len(line)), *rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        line = line[:pos] + rng.choice("abé😀 ") * n_inserted + line[pos + n_deleted :]
    return line


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("ab", max_size=12), st.text("ab", max_size=12), st.integers(0, 5))
def test_banded_edit_distance_matches_brute_force(a, b, limit):
    first, second = (
        np.array([ord(char) for char in text], np.uint32) for text in (a, b)
    )
    assert within_edit_distance(first, second, limit) == is_within_edit_distance(
        a, b, limit
    )


@pytest.mark.parametrize(
    ("tolerance", "cell_rows"),
    [(EditTolerance(), 1000), (EditTolerance(3, 4), 5), (EditTolerance(0), 1000)],
)
def test_removed_lines_match_all_pairs_comparison(spark, tolerance, cell_rows):
    rng = random.Random(1)
    base_lines = [
        generate_text(rng, 30)[:size] for size in (3, 9, 19, 20, 21, 39, 40, 41, 42, 90)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(120):
        lines = [
            add_typos(rng, rng.choice(base_lines), rng.randrange(4)) for _ in range(4)
        ]
        texts.append("\n".join([*lines, "", generate_text(rng, 5)]))

    seen_lines, expected = [], []
    for text in texts:
        lines, removed, n_copied = (text or "").split("\n"), [], 0
        for line_no, line in filter(lambda entry: words_of(entry[1]), enumerate(lines)):
            limits = (
                tolerance.edits(min(len(line), len(other))) for other in seen_lines
            )
            if any(
                is_within_edit_distance(line, *pair)
                for pair in zip(seen_lines, limits, strict=True)
            ):
                removed.append(line_no)
            n_copied += line in seen_lines
            seen_lines.append(line)
        remaining_text = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        expected.append((remaining_text, removed, n_copied, len(removed) - n_copied))

    deduped_df = remove_similar_lines(
        create_documents_df(spark, texts), tolerance, cell_rows=cell_rows
    )
    assert (
        collect_sorted_by_id(
            deduped_df, "text", "removed_lines", "n_copied_lines", "n_edited_lines"
        )
        == expected
    )
    assert any(n_edited for *_, n_edited in expected) == (tolerance.max_edits > 0)


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_cells = operator._cells

    def spy_cells(*args):
        cells_df = original_cells(*args)
        cell_sizes_df = cells_df.groupBy("cell").count()
        pair_counts.append(
            cell_sizes_df.selectExpr("sum(count * (count - 1) / 2)").first()[0]
        )
        return cells_df

    monkeypatch.setattr(operator, "_cells", spy_cells)
    names = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(5000)
    ]
    names.append(f"{names[0][:4]}!{names[0][4:8]}")
    texts = [
        f"This comment was written by {name} and has not been reviewed."
        for name in names
    ]
    deduped_df = remove_similar_lines(create_documents_df(spark, texts))
    # These lines allow three edits, so matching names share a subsequence of at least six letters.
    names_by_subseq, expected = defaultdict(list), []
    for name in names:
        subseqs = set(combinations(name, 6))
        expected.append(
            any(
                is_within_edit_distance(name, other, 3)
                for key in subseqs
                for other in names_by_subseq[key]
            )
        )
        for key in subseqs:
            names_by_subseq[key].append(name)
    assert collect_sorted_by_id(deduped_df, "n_edited_lines") == expected
    assert expected[-1]
    assert pair_counts[0] < 10 * len(texts)


def compute_edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance using unbanded dynamic programming."""
    chars = np.array(list(b))
    offsets = np.arange(len(b) + 1)
    row = offsets
    for char in a:
        row = np.r_[row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != char))]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def test_long_lines_allow_one_edit_per_twenty_characters(spark):
    # The lines and their corruptions are synthetic.
    rng = random.Random(3)
    words = generate_text(rng, 90).split(" ")
    texts = [" ".join(words), " ".join([*words[:40], "REPLACED", *words[41:]])]
    for size in (60, 163, 817, 20_000):
        line = generate_text(rng, size)[:size]
        texts.append(line)
        for marker, n_edits in (("#", size // 20), ("%", size // 20 + 1)):
            edit_positions = {
                size * (2 * n + 1) // (2 * n_edits) for n in range(n_edits)
            }
            texts.append(
                "".join(
                    marker if n in edit_positions else char
                    for n, char in enumerate(line)
                )
            )
    deduped_df = remove_similar_lines(create_documents_df(spark, texts))
    assert collect_sorted_by_id(deduped_df, "n_edited_lines") == [0, 1] + [0, 1, 0] * 4


@pytest.mark.parametrize("cell_rows", [1000, 3])
def test_removed_long_lines_match_all_pairs_comparison(spark, cell_rows):
    # The lines and their typos are synthetic.
    rng, texts, expected = random.Random(4), [], []
    for size in (59, 78, 80, 82, 100, 160, 400):
        base_line = generate_text(rng, size)[:size]
        variants = [
            add_typos(rng, base_line, rng.randrange(size // 12)) for _ in range(14)
        ]
        for i, line in enumerate(variants):
            matches = (
                20 * compute_edit_distance(line, other) <= min(len(line), len(other))
                for other in variants[:i]
            )
            expected.append([0] * any(matches))
        texts += variants
    deduped_df = remove_similar_lines(
        create_documents_df(spark, texts), cell_rows=cell_rows
    )
    assert collect_sorted_by_id(deduped_df, "removed_lines") == expected


@pytest.mark.parametrize("characters_per_edit", [2, 7, 20])
def test_lines_at_edit_limit_share_a_segment_key(characters_per_edit):
    rng = random.Random(5)
    tolerance = EditTolerance(characters_per_edit=characters_per_edit)
    bands = [
        band for band in operator._iter_length_bands(tolerance) if band.least < 1000
    ]
    for _ in range(500):
        line = generate_text(rng, 200)[: rng.randint(characters_per_edit, 500)]
        n_segments = tolerance.edits(len(line)) + 1
        variant_chars = list(line)
        edit_templates = rng.choice([["#"], ["#{}"], ["#", "#{}", "#{}", ""]])
        # Inject a synthetic edit into every segment but one.
        for segment in rng.sample(range(n_segments), n_segments - 1):
            pos = len(line) * (2 * segment + 1) // (2 * n_segments)
            variant_chars[pos] = rng.choice(edit_templates).format(line[pos])
        texts = [line, "".join(variant_chars)]
        if len(texts[1]) >= len(line):
            batch = pa.record_batch(
                {"line": [0, 1], "text": texts, "size": list(map(len, texts))}
            )
            keys = operator._build_segment_keys(tolerance, bands, batch)
            indexed_keys = keys["key"][(keys["line"] == 0) & keys["indexed"]]
            assert np.isin(indexed_keys, keys["key"][keys["line"] == 1]).any()


def test_candidate_pairs_of_variants_are_not_materialized(spark, monkeypatch):
    rng = random.Random(6)
    row_counts = []
    original_stored = scratch._stored

    def spy_stored(*args):
        stored_df = original_stored(*args)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "_stored", spy_stored)
    # The synthetic variants are anagrams, so character counts cannot distinguish them.
    prefix = generate_text(rng, 40)[:80]
    texts = [
        prefix + "".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 26))
        for _ in range(600)
    ]
    texts.append(f"#{texts[0]}")
    deduped_df = remove_similar_lines(create_documents_df(spark, texts))
    assert collect_sorted_by_id(deduped_df, "n_edited_lines") == [0] * 600 + [1]
    assert max(row_counts) < sum(map(len, texts))


def test_variant_in_many_blocks_probes_at_most_two(spark, monkeypatch):
    rng = random.Random(8)
    probe_counts = []
    original_in_order = operator._in_order

    def spy_in_order(cells_df, *args):
        probe_counts.append(cells_df.where("probes").count())
        return original_in_order(cells_df, *args)

    monkeypatch.setattr(operator, "_in_order", spy_in_order)
    # The line and its typos are synthetic.
    base_line = generate_text(rng, 200)[:400]
    texts = [
        f"{base_line[:pos]}#{base_line[pos + 1 :]}" for pos in range(len(base_line))
    ]
    deduped_df = remove_similar_lines(create_documents_df(spark, texts))
    assert collect_sorted_by_id(deduped_df, "n_edited_lines") == [0] + [1] * 399
    assert max(probe_counts) <= 2 * len(texts)


def test_cross_cluster_pairs_are_generated_once_across_shared_blocks(spark):
    members_df = spark.range(101).toDF("line")
    lines_df = members_df.selectExpr(
        "line", "100 size", "line DIV 100 * 100 family", "true unsettled"
    )
    blocks_df = members_df.crossJoin(
        spark.range(1000, 1030).selectExpr("id key", "101 n_lines")
    )
    with scratch.temporary_tables() as store:
        cells_df = operator._cells(
            blocks_df, lines_df, members_df, EditTolerance(), 1000, store
        )
        probes_df = cells_df.where("probes").select("cell", "line")
        pairs_df = probes_df.join(
            cells_df.where("indexed").selectExpr("cell", "line other"), "cell"
        )
        actual = pairs_df.where("line != other").select("line", "other").collect()
    expected = [pair for line in range(100) for pair in ((line, 100), (100, line))]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_blocks_with_different_lines_of_a_cluster_are_not_merged(spark):
    columns = (
        "id DIV 10 key",
        "id line",
        "if(id % 10 = 9, id, 0) family",
        "true probes",
    )
    with scratch.temporary_tables() as store:
        merged_df = operator._merge_blocks_by_cluster(
            spark.range(100).selectExpr(*columns), store
        )
        assert [size for _, size in merged_df.groupBy("key").count().collect()] == [
            10
        ] * 10


def test_shuffle_larger_than_input_text_runs_in_multiple_passes(spark):
    rows_per_pass, gigabyte = [], 10**9

    def record_row_count(subset_df, _):
        rows_per_pass.append(subset_df.count())
        return subset_df

    with scratch.temporary_tables() as store:
        scratch_store = operator._ScratchStore(store, text_bytes=gigabyte)
        result_df = scratch_store.in_turns(
            spark.range(-20, 20), "id", 2 * gigabyte, record_row_count
        )
        assert sorted(row.id for row in result_df.collect()) == list(range(-20, 20))
    assert rows_per_pass == [10] * 4


@pytest.mark.parametrize("characters_per_edit", [2, 5, 20])
def test_batched_comparison_matches_unbanded_edit_distance(characters_per_edit):
    # The lines and their typos are synthetic.
    rng = random.Random(7)
    tolerance = EditTolerance(characters_per_edit=characters_per_edit)
    texts, expected = [], []
    for n_edits in [1, 2, 3, 10, 31, 32, 62, 63, 64] * 12:
        line = generate_text(rng, 600)[: n_edits * characters_per_edit + 1]
        shift = rng.randint(0, n_edits)
        shifted = line[shift:] + "#" * (n_edits - shift + rng.randint(0, 1))
        pair = [
            line,
            rng.choice([shifted, add_typos(rng, line, n_edits + n_edits // 8)]),
        ]
        step = rng.choice([1, -1])
        texts += [text[::step] for text in rng.sample(pair, 2)]
        expected += [
            compute_edit_distance(*pair) <= tolerance.edits(min(map(len, pair))),
            False,
        ]
    is_near_duplicate = np.zeros(len(texts), bool)
    operator._mark_near_duplicates(
        texts, np.arange(len(texts)).reshape(-1, 2), tolerance, is_near_duplicate
    )
    assert is_near_duplicate.tolist() == expected
    assert 0 < sum(expected) < len(texts) / 2


def test_skips_comparison_for_exact_duplicates_and_single_segment_matches(
    spark, monkeypatch
):
    rng = random.Random(9)
    compared_texts = []
    original_with_texts = operator._with_texts

    def spy_with_texts(*args):
        members_df = original_with_texts(*args)
        compared_texts.extend(row.text for row in members_df.collect())
        return members_df

    def generate_letters(size):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))

    monkeypatch.setattr(operator, "_with_texts", spy_with_texts)
    # Generate pairs of synthetic lines that share only a prefix.
    texts = [
        prefix + generate_letters(380)
        for prefix in map(generate_letters, [20] * 50)
        for _ in range(2)
    ]
    texts += [*texts[10:20], f"{texts[0]}#"]
    deduped_df = remove_similar_lines(create_documents_df(spark, texts))
    assert collect_sorted_by_id(deduped_df, "n_copied_lines") == [0] * 100 + [
        1
    ] * 10 + [0]
    assert collect_sorted_by_id(deduped_df, "n_edited_lines") == [0] * 110 + [1]
    assert sorted(compared_texts) == [texts[0], texts[-1]]


@pytest.mark.parametrize(
    "tolerance", [EditTolerance(), EditTolerance(6), EditTolerance(30, 7)]
)
def test_detects_near_duplicates_with_edits_in_distinct_segments(spark, tolerance):
    # The lines and their corruptions are synthetic.
    rng, texts = random.Random(10), []
    for size in [*range(20, 420), *range(420, 3000, 43)]:
        chars = rng.choices("abcdefghijklmnopqrstuvwxyzéж語😀", k=size)
        n_edits = tolerance.edits(size)
        variant_chars = list(chars)
        edit_templates = rng.choice([["#"], ["#{}"], ["#", "#{}"]])
        for segment in rng.sample(range(n_edits + 2), n_edits):
            pos = size * (2 * segment + 1) // (2 * n_edits + 4)
            variant_chars[pos] = rng.choice(edit_templates).format(chars[pos])
        texts += rng.sample(["".join(chars), "".join(variant_chars)], 2)
    deduped_df = remove_similar_lines(create_documents_df(spark, texts), tolerance)
    assert collect_sorted_by_id(deduped_df, "n_edited_lines") == [0, 1] * (
        len(texts) // 2
    )
