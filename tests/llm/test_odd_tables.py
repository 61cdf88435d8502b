"""Test that every operator and stage follows the ``cupel.llm.documents`` contract on edge-case tables."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from cupel.llm.contamination import find_contamination
from cupel.llm.jaccard import group_similar_documents, join_similar_documents
from cupel.llm.jobs import production_mixture
from cupel.llm.languages import fit_text_model, identify_languages
from cupel.llm.likelihood import fit_masked_model, score_documents
from cupel.llm.lines import remove_similar_lines
from cupel.llm.phrases import remove_repeated_passages
from cupel.llm.quality import apply_quality_rules
from cupel.llm.sharding import assign_shards
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows_equal, create_df, submit_checks

LONG_TEXT = generate_text(random.Random(1), 100_000)
SHORT_TEXT = generate_text(random.Random(2), 30)
BENCHMARK = ("item_id long, text string", (1, SHORT_TEXT), (2, LONG_TEXT[-300:]))
DUPLICATE_ROW = (50, SHORT_TEXT, "en", "a", 1)
ROWS = [
    *[(doc_id, text, "en", "a", 1) for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    *[DUPLICATE_ROW] * 3,
    (51, "one id", "de", "a", 1),
    (51, "two texts", "de", "a", 1),
    (52, "two sources", "de", "a", 1),
    (52, "two sources", "de", "b", 1),
    (53, LONG_TEXT, None, None, None),
    (None, "no id", "en", "b", 1),
    *[(None, None, None, None, None)] * 2,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "id",
    "variant",
    "doc",
    "repeat_no",
    "count",
    "line",
    "host",
    "first",
    "rest",
    "a.`b",
]

# Each operator, keyed by one of its non-nullable output columns.
OPERATORS = {
    "kept": apply_quality_rules,
    "shard": lambda df: assign_shards(df, ["source", "n_chars"], shards=2),
    "copies": production_mixture,
    "n_removed": remove_repeated_passages,
    "n_edited_lines": remove_similar_lines,
    "language": lambda df: identify_languages(
        df, fit_text_model(df, lit("en")), host="source", declared="lang"
    ),
    "n_tokens": lambda df: score_documents(df, fit_masked_model(df)),
    "contaminated": lambda df: find_contamination(
        df, create_df(df.sparkSession, *BENCHMARK)
    ),
    "n_shingles": group_similar_documents,
    "n_links": lambda df: join_similar_documents(df).members,
}


def create_edge_case_df(spark, rows: list[tuple]) -> DataFrame:
    extra_columns = {name: lit("mine") for name in [*CONFLICTING_COLUMNS, *OPERATORS]}
    return create_df(spark, DOCUMENT_SCHEMA, *rows).withColumns(extra_columns)


@pytest.fixture(scope="module")
def operated(request, spark):
    def run_operator(result: str, rows: list[tuple]) -> list:
        return OPERATORS[result](
            create_edge_case_df(spark.newSession(), rows)
        ).collect()

    yield from submit_checks(request, run_operator)


@pytest.fixture(scope="module")
def staged(request, spark, sample_data):
    def run_stage(stage: str, rows: list[tuple]) -> tuple[list[str], list]:
        session = spark.newSession()
        result_df = dict(STAGES)[stage](
            session, create_edge_case_df(session, rows), sample_data
        )
        return result_df.columns, result_df.collect()

    yield from submit_checks(request, run_stage)


parametrize_tables = pytest.mark.parametrize(
    "rows", [ROWS, ROWS[-1:], []], ids=["awkward", "null", "empty"]
)


@parametrize_tables
@pytest.mark.parametrize("result", OPERATORS)
def test_operator_annotates_every_row_and_preserves_input_columns(
    request, operated, result, rows
):
    output_rows = operated[request.node].result()
    passthrough_values = [
        (row.doc_id, row.lang, row.source, row.n_chars, row.text is None)
        for row in output_rows
    ]
    assert_rows_equal(
        passthrough_values, [(row[0], *row[2:], row[1] is None) for row in rows]
    )
    assert all(
        row[name] == "mine" for row in output_rows for name in CONFLICTING_COLUMNS
    )
    assert all(row[result] not in (None, "mine") for row in output_rows)
    assert (
        len(
            {
                (row.text, row[result])
                for row in output_rows
                if row.doc_id == DUPLICATE_ROW[0]
            }
        )
        <= 1
    )
    assert all(row.text == LONG_TEXT for row in output_rows if row.doc_id == 53)


@parametrize_tables
@pytest.mark.parametrize("stage", dict(STAGES))
def test_stage_preserves_columns_and_clean_documents(
    request, staged, spark, stage, rows
):
    columns, output_rows = staged[request.node].result()
    if stage == "token_packing":
        segments = [
            pair
            for row in output_rows
            for pair in zip(row.doc_ids, row.doc_offsets, strict=True)
        ]
        assert_rows_equal(
            [pair for pair in segments if not pair[1]], [(row[0], 0) for row in rows]
        )
        return
    assert columns == create_edge_case_df(spark, []).columns
    assert all(
        row[name] == "mine"
        for row in output_rows
        for name in [*CONFLICTING_COLUMNS, *OPERATORS]
    )
    assert any(row.text == LONG_TEXT for row in output_rows) == (rows is ROWS)
