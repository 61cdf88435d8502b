import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import contamination
from cupel.llm.contamination import (
    ContaminationThresholds,
    alignment_score,
    find_contamination,
)
from cupel.llm.words import split_normalized_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    apply_word_edits,
)
from tests.support import create_df

ITEM_SCHEMA = "item_id long, text string"
QUESTION = "which of the following is true"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
def test_alignment_score_matches_reference_smith_waterman(item, passage):
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i][j] + (2 if a == b else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    assert alignment_score(np.array(item), np.array(passage)) == max(map(max, scores))


@pytest.mark.parametrize("block_bytes", [1 << 24, 1500])
def test_detects_edited_and_partial_copies_but_not_incidental_overlaps(
    spark, block_bytes
):
    rng = random.Random(1)
    items = [generate_text(rng, num_words) for num_words in range(15, 75, 5)]
    texts, expected = list(EDGE_CASE_TEXTS), [[] for _ in EDGE_CASE_TEXTS]
    for item_id, item in enumerate(items):
        words = item.split()
        leaked_passages = [
            item,
            f"“{item.upper().replace(' ', ',\n')}”",
            apply_word_edits(rng, item, len(words) // 5),
            " ".join("other" if n % 4 == 3 else word for n, word in enumerate(words)),
            " ".join(words[1:14]),
        ]
        clean_passages = [" ".join(words[:6]), " ".join(sorted(words))]
        for passage in leaked_passages + clean_passages:
            texts.append(
                f"{generate_text(rng, item_id * 9)} {passage} {generate_text(rng, 30)}"
            )
        expected += [[item_id]] * len(leaked_passages) + [[]] * len(clean_passages)
    texts.append(f"{items[3]} {items[0]}")
    expected.append([0, 3])

    edge_case_items = [(90, None), (91, ""), (92, "one"), (0, items[0])]
    benchmark_df = create_df(spark, ITEM_SCHEMA, *enumerate(items), *edge_case_items)
    result_df = find_contamination(
        create_documents_df(spark, texts), benchmark_df, block_bytes=block_bytes
    )
    rows = collect_sorted_by_id(result_df, "item_ids", "contaminated", "similarity")
    assert [row[:2] for row in rows] == [(ids, bool(ids)) for ids in expected]
    assert (rows[0][2], rows[-1][2]) == (0, 1)


def test_detects_item_duplicated_across_most_of_corpus(spark):
    item = generate_text(random.Random(2), 20)
    docs_df = create_documents_df(spark, [item] * 2000 + ["clean"])
    result_df = find_contamination(docs_df, create_df(spark, ITEM_SCHEMA, (None, item)))
    assert collect_sorted_by_id(result_df, "contaminated", "item_ids") == [
        (True, [])
    ] * 2000 + [(False, [])]


def test_ignores_boilerplate_shared_by_all_items(spark):
    rng = random.Random(3)
    items = [f"{QUESTION} {generate_text(rng, 30)}" for _ in range(300)]
    quiz = " ".join(f"{QUESTION} {generate_text(rng, 10)}" for _ in range(5))
    docs_df = create_documents_df(spark, [quiz, f"{quiz} {items[17]}"])
    result_df = find_contamination(
        docs_df, create_df(spark, ITEM_SCHEMA, *enumerate(items))
    )
    assert collect_sorted_by_id(result_df, "item_ids") == [[], [17]]


def test_frequent_seed_lookup_uses_bounded_memory():
    rng = random.Random(4)
    texts = [f"{QUESTION} {generate_text(rng, 30)}" for _ in range(500)]
    items = pa.table({"item_id": range(500), "text": texts})
    surprisal = np.full(1 << 18, 14.0)
    index = contamination._build_seed_index(items, surprisal, ContaminationThresholds())
    words = split_normalized_words(pa.array([f"{QUESTION} and so " * 200]))

    tracemalloc.start()
    num_pairs = sum(
        1
        for _ in contamination._find_seed_hits(words, index, ContaminationThresholds())
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_pairs == 500 and peak_bytes < 5_000_000


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        create_documents_df(spark, EDGE_CASE_TEXTS), create_df(spark, ITEM_SCHEMA)
    )
    assert collect_sorted_by_id(result_df, "contaminated") == [False] * len(
        EDGE_CASE_TEXTS
    )
