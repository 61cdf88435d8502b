import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cupel.llm import jaccard
from cupel.llm.count_tree import Boxes, CountTree
from cupel.llm.jaccard import (
    SimilarityConfig,
    group_similar_documents,
    join_similar_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    apply_word_edits,
    words_of,
)
from tests.support import LARGE_TABLE_CONF, assert_rows_equal, create_df


def compute_expected_pairs(
    texts: list[str | None], similarity: SimilarityConfig
) -> tuple[list, list]:
    """Return each text's shingle set and all index pairs that meet the Jaccard threshold."""
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for words in (words_of((text or "").encode().lower().decode()) for text in texts):
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    return shingle_sets, [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= similarity.percent * len(left | right)
    ]


def compute_expected_clusters(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets, edges = compute_expected_pairs(texts, similarity)
    labels = list(range(len(texts)))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [
        (len(shingle_sets[n]), label, labels.count(label), n == label)
        for n, label in enumerate(labels)
    ]


def generate_similar_texts(rng: random.Random) -> list[str | None]:
    """Generate edge cases, near-duplicate clusters, a transitive chain, templated texts and random overlaps."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Éa b", "éa b"]
    for num_words in (12, 45, 80, 150):
        base_text = generate_text(rng, num_words)
        texts += [
            apply_word_edits(rng, base_text, rng.randint(1, 3)) for _ in range(40)
        ]
    chain_words = generate_text(rng, 300).split()
    boilerplate = generate_text(rng, 50)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 200, 5)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(3, 14))}" for _ in range(40)
    ]
    texts += [" ".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 8)) for _ in range(80)]
    rng.shuffle(texts)
    return texts


parametrize_settings = pytest.mark.parametrize(
    ("similarity", "cell_rows", "plan"),
    [
        (SimilarityConfig(), 1000, {}),
        (SimilarityConfig(), 8, LARGE_TABLE_CONF),
        (SimilarityConfig(1, 55), 30, {}),
    ],
)


@parametrize_settings
def test_connected_components_match_brute_force(
    spark, configure, similarity, cell_rows, plan
):
    configure(plan)
    texts = generate_similar_texts(random.Random(cell_rows))
    clusters_df = group_similar_documents(
        create_documents_df(spark, texts), similarity, cell_rows=cell_rows
    )
    columns = ("n_shingles", "component_id", "component_size", "is_first")
    assert collect_sorted_by_id(clusters_df, *columns) == compute_expected_clusters(
        texts, similarity
    )


@parametrize_settings
def test_similarity_join_matches_brute_force(
    spark, configure, similarity, cell_rows, plan
):
    configure(plan)
    texts = generate_similar_texts(random.Random(cell_rows))
    texts += texts[::7]
    members_df, edges_df = join_similar_documents(
        create_documents_df(spark, texts), similarity, cell_rows=cell_rows
    )

    shingle_sets, pairs = compute_expected_pairs(texts, similarity)
    class_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    expected = [
        (class_ids[n], len(shingles), degrees[n])
        for n, shingles in enumerate(shingle_sets)
    ]
    assert (
        collect_sorted_by_id(members_df, "class_id", "n_shingles", "n_links")
        == expected
    )
    class_edges = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in pairs
        if {a, b} <= set(class_ids)
    ]
    assert_rows_equal(
        edges_df,
        [
            (a, b, n, n / len(shingle_sets[a] | shingle_sets[b]))
            for a, b, n in class_edges
        ],
    )


def test_marks_exactly_one_of_many_duplicate_rows_as_first(spark, configure):
    configure(LARGE_TABLE_CONF)
    rows = [(4, "again")] * 50 + [(5, "again")] * 2 + [(None, None)] * 30
    clusters_df = group_similar_documents(
        create_df(spark, "doc_id long, text string", *rows)
    )
    assert clusters_df.count() == len(rows)
    assert_rows_equal(
        clusters_df.where("is_first").select("doc_id", "component_size"),
        [(4, 52), (None, 30)],
    )


def test_threshold_is_inclusive_and_one_duplicate_is_marked_first(spark):
    words = generate_text(random.Random(1), 104).split()
    other_words = generate_text(random.Random(2), 104).split()
    texts = [
        " ".join(part) for part in (words, words[:84], other_words, other_words[:83])
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (None, "alone")]
    clusters_df = group_similar_documents(
        create_df(spark, "doc_id long, text string", *rows)
    )
    expected = [(0, 0, True), (0, 0, False), (1, 0, False), (2, 2, True), (3, 3, True)]
    expected += [(None, 0, False), (None, None, True)]
    assert_rows_equal(
        clusters_df.select("doc_id", "component_id", "is_first"), expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    base_text = generate_text(rng, 200)
    docs_df = create_documents_df(
        spark, [base_text, *[apply_word_edits(rng, base_text, 3) for _ in range(1500)]]
    )
    assert set(
        collect_sorted_by_id(group_similar_documents(docs_df), "component_id")
    ) == {0}
    assert sum(pair_counts) < 10 * 1500


def test_dissimilar_templated_documents_are_pruned_before_verification(
    spark, monkeypatch
):
    rng = random.Random(5)
    template = generate_text(rng, 104)
    monkeypatch.setattr(
        jaccard, "_verified", lambda *_: pytest.fail("no pair needs verifying")
    )
    docs_df = create_documents_df(
        spark, [f"{template} {generate_text(rng, 13 + n % 12)}" for n in range(500)]
    )
    assert collect_sorted_by_id(
        group_similar_documents(docs_df), "component_id"
    ) == list(range(500))


def test_count_tree_returns_exactly_the_pairs_within_bounds():
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 6, (700, 5))
    sizes = counts.sum(axis=1) + 1
    components = rng.integers(0, 9, 700)
    is_indexed = rng.random(700) < 0.8
    range_starts = np.arange(700) // 300 * 300
    tree = CountTree(Boxes(counts, sizes, sizes, components), is_indexed, 70)
    expected = [
        (a, b)
        for a in range(700)
        for b in range(range_starts[a], a)
        if is_indexed[b] and components[a] != components[b]
        if 170 * np.minimum(counts[a], counts[b]).sum() >= 70 * (sizes[a] + sizes[b])
    ]

    def find_pairs(max_candidates: int) -> list[tuple]:
        pairs = tree.partners(
            np.arange(700), range_starts, np.full(700, max_candidates)
        )
        return sorted(pair for a, b in pairs for pair in zip(a, b, strict=True))

    assert expected and find_pairs(700) == expected
    assert find_pairs(1) == sorted(dict(reversed(expected)).items())
