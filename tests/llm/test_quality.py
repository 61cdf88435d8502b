import random
from collections import Counter

import pyarrow.parquet as pq

from cupel.llm.quality import METRICS, QualityRules, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import get_executed_plan


def compute_expected_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, 60, "a").replace("aa ", "a\n") for _ in range(40)],
    ]
    # 10 repeated words out of 50 is exactly at the threshold; 10 out of 49 exceeds it.
    texts += [
        f"v w x y z {generate_text(rng, n_filler_words)} v w x y z"
        for n_filler_words in (40, 39)
    ]
    quality_df = apply_quality_rules(create_documents_df(spark, texts))
    assert collect_sorted_by_id(quality_df, *METRICS, "base_failed") == [
        compute_expected_metrics(text) for text in texts
    ]
    assert collect_sorted_by_id(quality_df, "kept")[-2:] == [True, False]


def test_line_is_removed_only_where_frequency_exceeds_threshold(spark):
    rng = random.Random(2)
    bodies = [generate_text(rng, 30) for _ in range(12)]
    # Host a has the footer four times and host b three times; the menu is on all three hosts.
    footers = {
        0: "Page 1.",
        3: "page  2",
        6: "PAGE 3!",
        9: "Page 4",
        1: "page 1",
        4: "page 1",
    }
    footers[7] = "page 5"
    texts = [f"menu\n{body}\n\n{footers.get(n, '')}" for n, body in enumerate(bodies)]
    rules = QualityRules(max_texts_per_host=3, max_texts_overall=100)
    per_host_df = apply_quality_rules(
        create_documents_df(spark, texts, "abc"), rules=rules
    )
    kept_footers = [footers.get(n, "") if n % 3 else None for n in range(12)]
    assert collect_sorted_by_id(per_host_df, "text") == [
        f"{body}\n" if footer is None else f"{body}\n\n{footer}"
        for body, footer in zip(bodies, kept_footers, strict=True)
    ]

    rules = QualityRules(max_texts_per_host=100, max_texts_overall=7)
    overall_df = apply_quality_rules(
        create_documents_df(spark, texts, "abc"), rules=rules
    )
    assert collect_sorted_by_id(overall_df, "text") == [
        text.removeprefix("menu\n") for text in texts
    ]


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    rng = random.Random(3)
    boilerplate = generate_text(rng, 70)
    duplicate_text = generate_text(rng, 30)
    texts = [
        f"{boilerplate}\n{generate_text(rng, n_words)}" for n_words in (9, 29, 30, 200)
    ] + [duplicate_text] * 9
    quality_df = apply_quality_rules(
        create_documents_df(spark, texts), rules=QualityRules(max_texts_per_host=3)
    )
    expected = [(False, 70), (False, 70), (True, 70), (True, 70)] + [(True, 0)] * 9
    assert collect_sorted_by_id(quality_df, "kept", "n_removed_words") == expected


def test_text_is_not_shuffled_when_only_kept_flag_is_needed(
    spark, sample_data, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    quality_df = apply_quality_rules(
        spark.read.parquet(f"{sample_data}/documents.parquet")
    )
    plan = get_executed_plan(quality_df.select("doc_id", "kept"))
    text_nodes = [line for line in plan.splitlines() if "text#" in line]
    assert (
        len(text_nodes) == 2
        and "xxhash64(text#" in text_nodes[0]
        and text_nodes[0].count("text#") == 1
    )


def test_removes_lines_with_high_relative_frequency_on_small_hosts(spark):
    rng = random.Random(4)
    texts = []
    sources = ""
    expected = []
    hosts = [("a", 5, 5, 1), ("b", 4, 4, 0), ("c", 99, 5, 1), ("d", 100, 5, 0)]
    for host, n_pages, n_with_footer, n_removed in hosts:
        footer = generate_text(rng, 6)
        texts += [
            f"{generate_text(rng, 30)}\n{footer * (n < n_with_footer)}"
            for n in range(n_pages)
        ]
        expected += [n_removed * (n < n_with_footer) for n in range(n_pages)]
        sources += host * n_pages
    quality_df = apply_quality_rules(create_documents_df(spark, texts, sources))
    assert collect_sorted_by_id(quality_df, "n_removed_lines") == expected


def test_removes_boilerplate_from_sample_data(spark, sample_data):
    path = f"{sample_data}/documents.parquet"
    texts = set(pq.read_table(path)["text"].to_pylist())
    doc_frequencies = Counter(
        line for text in texts for line in set(text.split("\n")) if words_of(line)
    )
    boilerplate = {line for line, count in doc_frequencies.items() if count >= 10}
    assert "Licensed under the Apache License, Version 2.0." in boilerplate
    cleaned_texts = collect_sorted_by_id(
        apply_quality_rules(spark.read.parquet(path)), "text"
    )
    assert not boilerplate & {
        line for text in cleaned_texts for line in text.split("\n")
    }
