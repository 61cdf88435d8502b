import random

import pyarrow.compute as pc
import pytest

from cupel.llm import phrases
from cupel.llm.phrases import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    apply_word_edits,
    words_of,
)
from tests.support import assert_rows_equal, create_df


def compute_expected_kept_words(
    texts: list[str | None], window: int
) -> list[list[str]]:
    seen_ngrams, kept_words = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        kept_words.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return kept_words


@pytest.mark.parametrize(("window", "hot"), [(20, 1000), (20, 3), (6, 20), (1, 1000)])
def test_kept_words_match_brute_force_ngram_search(spark, window, hot):
    rng = random.Random(window)
    passages = [generate_text(rng, size) for size in (19, 20, 21, 60, 200)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for _ in range(120):
        parts = [
            apply_word_edits(rng, rng.choice(passages), rng.randrange(3))
            for _ in range(2)
        ]
        text = f"{generate_text(rng, rng.randrange(9))} {parts[0]} {generate_text(rng, 2)} {parts[1]}"
        texts.append(text.replace("a ", rng.choice(["a ", "a\n", "a \t "])))
    texts += [" ".join(rng.choices("ab", [9, 1], k=80)) for _ in range(30)]

    docs_df = create_documents_df(spark, texts)
    deduped_df = remove_repeated_passages(
        docs_df, window=window, hot_anchor_stretches=hot
    )
    rows = collect_sorted_by_id(
        deduped_df, "text", "n_words", "n_removed", "removed_spans"
    )
    for text, kept_words, row in zip(
        texts, compute_expected_kept_words(texts, window), rows, strict=True
    ):
        remaining_text, n_words, n_removed, spans = row
        assert words_of(remaining_text) == kept_words
        assert (n_words, n_removed) == (
            len(words_of(text)),
            len(words_of(text)) - len(kept_words),
        )
        assert (
            sum(len(text.encode()[start:end].split()) for start, end in spans)
            == n_removed
        )
        assert n_removed or remaining_text == text


def test_null_id_sorts_last_and_duplicate_rows_do_not_match_each_other(spark):
    rows = [(None, "x a b c"), (5, "a b c y"), (5, "a b c y"), (-9, "z z z z")]
    docs_df = create_df(spark, "doc_id long, text string", *rows)
    assert_rows_equal(
        remove_repeated_passages(docs_df, window=3).select("doc_id", "text"),
        [(None, "x "), (5, "a b c y"), (5, "a b c y"), (-9, "z ")],
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_documents_with_same_id_do_not_share_anchors(spark, monkeypatch, doc_id):
    original_cut_stretches = phrases._cut_stretches

    def check_anchor_counts(window, batches):
        for batch in batches:
            assert pc.max(batch["anchors"].value_lengths()).as_py() <= 11
            yield from original_cut_stretches(window, [batch])

    monkeypatch.setattr(phrases, "_cut_stretches", check_anchor_counts)
    texts = [generate_text(random.Random(seed), 30) for seed in range(200)]
    rows = [(doc_id, text) for text in texts] + list(enumerate(texts, -200))
    deduped_df = remove_repeated_passages(
        create_df(spark, "doc_id long, text string", *rows)
    )
    expected = [(doc_id, 30)] * 200 + [(unique_id, 0) for unique_id in range(-200, 0)]
    assert_rows_equal(deduped_df.select("doc_id", "n_removed"), expected)
