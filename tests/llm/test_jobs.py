"""Integration tests for the jobs and the corpus pipeline on sample tables."""

import random
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cupel.llm import jobs, jobs_sql
from cupel.sources.scratch import materialize
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    apply_word_edits,
)
from tests.llm.test_quality import compute_expected_metrics
from tests.support import assert_rows_equal, inject_first_attempt_failure, create_df


@pytest.fixture(scope="module")
def texts(sample_data) -> list[str]:
    return (
        pq.read_table(f"{sample_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_copy_groups, jobs_sql.NEAR_COPY_GROUPS),
        (jobs.passage_removals, jobs_sql.WORDS_LEFT_BY_PASSAGE_REMOVAL),
    ],
    ids=["near copies", "passages"],
)
def test_job_matches_reference_sql(spark, sample_data, job, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_data}/documents.parquet").create_view("documents")
        expected = conn.sql(sql)
        assert_rows_equal(
            job(spark, sample_data).select(*expected.columns), expected.fetchall()
        )


def test_most_sample_documents_pass_quality_rules(spark, sample_data, texts):
    quality_df = jobs.quality_verdicts(spark, sample_data)
    rows = collect_sorted_by_id(quality_df, *quality_df.columns[1:8])
    assert [row[:-1] for row in rows] == [
        compute_expected_metrics(text) for text in texts
    ]
    assert sum(row[-1] for row in rows) > 0.8 * len(texts)


def test_manifest_contains_checksums_for_all_shards(spark, sample_data, texts):
    rows = collect_sorted_by_id(
        jobs.shard_manifest(spark, sample_data), "text_crc32", "shard"
    )
    assert [checksum for checksum, _ in rows] == [
        zlib.crc32(text.encode()) for text in texts
    ]
    assert {shard for _, shard in rows} == set(range(24))


def test_mixture_upsamples_word_count_by_50_percent(spark, sample_data):
    sizes, sampled_sizes = zip(
        *collect_sorted_by_id(jobs.mixture_plan(spark, sample_data), "size", "taken"),
        strict=True,
    )
    assert sum(sampled_sizes) == pytest.approx(1.5 * sum(sizes), rel=0.02)


def test_detects_every_verbatim_benchmark_item(spark, sample_data, texts):
    items = pq.read_table(f"{sample_data}/benchmark.parquet").to_pylist()
    detected_ids = collect_sorted_by_id(
        jobs.benchmark_leaks(spark, sample_data), "item_ids"
    )
    verbatim_ids = [
        {item["item_id"] for item in items if item["text"] in text} for text in texts
    ]
    assert all(
        expected <= set(actual)
        for expected, actual in zip(verbatim_ids, detected_ids, strict=True)
    )
    assert 0 < sum(map(bool, detected_ids)) <= 1.2 * sum(map(bool, verbatim_ids))


def test_each_stage_removes_injected_bad_data_despite_task_failures(spark, tmp_path):
    rng = random.Random(1)
    item = generate_text(rng, 30)
    footer = generate_text(rng, 8)
    clean_texts = [generate_text(rng, 150) for _ in range(30)]
    bad_texts = [
        "too short",
        footer * 2,
        clean_texts[0],
        apply_word_edits(rng, clean_texts[1], 1),
    ]
    bad_texts.append(f"{generate_text(rng, 100)} {apply_word_edits(rng, item, 3)}")
    docs_df = create_documents_df(
        spark, [f"{text}\n{footer}" for text in clean_texts + bad_texts], "s"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = create_df(spark, "item_id long, text string", (1, item))
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(
            stage(spark, inject_first_attempt_failure(docs_df), str(tmp_path))
        )
        ids_by_stage.append(collect_sorted_by_id(docs_df, "doc_id"))
    clean_ids = list(range(30))
    assert ids_by_stage[:3] == [[*clean_ids, 32, 33, 34], [*clean_ids, 34], clean_ids]
    assert len(ids_by_stage[3]) == 45
    assert set(collect_sorted_by_id(docs_df, "text", "n_chars")) == {
        (text, len(text)) for text in clean_texts
    }

    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(doc_id for row in packed_rows for doc_id in row.doc_ids) == Counter(
        ids_by_stage[3]
    )
