import random
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, expr, lit, trim

from cupel.llm.languages import fit_text_model, identify_languages, parse_html_pages
from tests.llm.corpus import collect_sorted_by_id, generate_text
from tests.support import assert_rows_equal, create_df

# Two synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcdef", "zz": "uvwxyz"}
PAGE_SCHEMA = "doc_id long, text string, host string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 3000, alphabet), language)
        for language, alphabet in ALPHABETS.items()
    ]
    rows += [("klm", None), (None, "aa")]
    return fit_text_model(create_df(spark, "text string, lang string", *rows))


def predict_languages(
    spark, model, background: list[tuple], *cases: tuple
) -> list[str]:
    """Predict languages for ``cases`` alongside background pages given as (count, language, host, declared)."""
    rng = random.Random(2)
    pages = [
        (generate_text(rng, 20, ALPHABETS[language]), host, declared)
        for count, language, host, declared in background
        for _ in range(count)
    ]
    docs_df = create_df(
        spark, PAGE_SCHEMA, *[(n, *page) for n, page in enumerate([*cases, *pages])]
    )
    return collect_sorted_by_id(identify_languages(docs_df, model), "language")[
        : len(cases)
    ]


def test_classifies_held_out_documents_accurately(spark, sample_data):
    docs_df = spark.read.parquet(f"{sample_data}/documents.parquet")
    model = fit_text_model(docs_df.where("doc_id % 2 = 0"))
    held_out_df = docs_df.where("doc_id % 2 = 1")
    predictions_df = identify_languages(
        held_out_df, model, host="source", declared=lit(None)
    )
    assert predictions_df.agg(avg(expr("int(language = lang)"))).first()[0] > 0.97


def test_context_corrects_short_pages_that_quote_another_language(spark, sample_data):
    model = fit_text_model(spark.read.parquet(f"{sample_data}/documents.parquet"))
    pages_df = spark.read.parquet(
        str(Path(sample_data).with_name("sf0.1") / "pages.parquet")
    )
    predictions_df = identify_languages(
        parse_html_pages(pages_df.withColumnRenamed("page_id", "doc_id")), model
    )
    # Each sample page's URL path contains its ground-truth language; the operator does not use the path.
    error_exprs = [
        f"count_if(url NOT LIKE '%/' || {c} || '/%')"
        for c in ("language", "text_language")
    ]
    errors_with_context, errors_text_only = predictions_df.selectExpr(
        *error_exprs
    ).first()
    assert errors_with_context < errors_text_only < 25


def test_uninformative_text_falls_back_to_host_then_domain_then_suffix(spark, model):
    background = [
        (90, "aa", "big.com", None),
        (40, "zz", "shop.co.zz", None),
        (30, "aa", "www.expats.co.zz", None),
        (20, "zz", "local.expats.co.zz", None),
    ]
    hosts = ["local.expats.co.zz", "new.expats.co.zz", "new.co.zz", "new.org", None]
    cases = [("12:30", host, None) for host in hosts]
    cases.append(("fade bead cafe deaf", "shop.co.zz", "zz"))
    assert predict_languages(spark, model, background, *cases) == [
        "zz",
        "aa",
        "zz",
        "aa",
        "aa",
        "aa",
    ]


def test_declared_language_is_weighted_by_observed_reliability(spark, model):
    case = (None, "a.com", "ZZ")
    reliable_background = [(60, "aa", "a.com", "aa"), (30, "zz", "a.com", "zz")]
    unreliable_background = [(90, "aa", "a.com", "zz"), (10, "zz", "a.com", "zz")]
    assert predict_languages(spark, model, reliable_background, case) == ["zz"]
    assert predict_languages(spark, model, unreliable_background, case) == ["aa"]


def test_tie_without_evidence_resolves_to_first_language(spark, model):
    predictions_df = identify_languages(
        create_df(spark, PAGE_SCHEMA, (1, None, None, None)), model
    )
    assert collect_sorted_by_id(
        predictions_df, "language", "probability", "text_language"
    ) == [("aa", 0.5, None)]


def test_model_trained_without_labels_predicts_null(spark):
    docs_df = create_df(spark, PAGE_SCHEMA, (1, "abc", "a.com", None))
    predictions_df = identify_languages(docs_df, fit_text_model(docs_df, "declared"))
    assert collect_sorted_by_id(
        predictions_df, "language", "probability", "text_language"
    ) == [(None, None, None)]


def test_parses_text_host_and_declared_language_from_pages(spark):
    # Synthetic pages; the second is truncated inside a script element.
    pages = [
        (
            "https://u@WWW.A.co.uk:80/x",
            "<HTML LANG='pt-BR'><nav>no</nav><!-- no --><p>a&amp;b</p>",
        ),
        (
            "b.org/?q=//c",
            '<meta content="de" http-equiv="Content-Language">c<script>"</p>" no',
        ),
        (None, None),
    ]
    parsed_df = parse_html_pages(create_df(spark, "url string, html string", *pages))
    assert_rows_equal(
        parsed_df.select(trim("text"), "host", "declared"),
        [("a b", "www.a.co.uk", "pt"), ("c", "b.org", "de"), (None, None, None)],
    )
