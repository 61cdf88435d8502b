"""Jobs that run each operator with its production settings on the full tables in a data directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``benchmark.parquet`` (``item_id``, ``text``) and ``pages.parquet`` (``page_id``,
``url``, ``html``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    log1p,
    regexp_replace,
    sha2,
    trim,
)

from cupel.llm.contamination import find_contamination
from cupel.llm.jaccard import group_similar_documents
from cupel.llm.languages import fit_text_model, identify_languages, parse_html_pages
from cupel.llm.likelihood import fit_masked_model, score_documents
from cupel.llm.lines import remove_similar_lines
from cupel.llm.mixing import plan_mixture, round_robin_weights
from cupel.llm.packing import pack_documents
from cupel.llm.phrases import remove_repeated_passages
from cupel.llm.quality import METRICS, apply_quality_rules
from cupel.llm.sharding import assign_shards
from cupel.llm.tokenizer import Tokenizer
from cupel.operators.joins import union_by_name


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def production_mixture(docs: DataFrame) -> DataFrame:
    """Plan a mixture of 1.5x the corpus word count, with round-robin source weights 3, 1 and 2."""
    return plan_mixture(
        docs, round_robin_weights([3, 1, 2]), total_share=1.5, max_epochs=2
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after boilerplate removal."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    result_columns = ("base_failed", "kept", "n_removed_lines", "n_removed_words")
    return evaluated.select("doc_id", *METRICS, *result_columns)


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of equal byte size, by source, language and length.

    The checksum lets readers verify a shard. ``law`` names the balancing criterion. ``grown_shard``
    is null because a tree split by byte size gives no guarantees for a different shard count.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    sharded = assign_shards(docs, ["source", "lang", log1p("n_chars")], shards=shards)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words and copies each document contributes to the training mixture."""
    plan = production_mixture(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Tokenize documents with the rank file ``ranks`` and pack them into 2,048-token sequences."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), Tokenizer.from_file(ranks)
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages; return the removed spans and a hash of the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " ")
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "removed_spans"
    )


def line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one edit per 20 characters of an earlier line; return cleaned texts."""
    deduplicated = remove_similar_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_copied_lines", "n_edited_lines", "removed_lines", "text"
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document, using a model fitted on document labels.

    Each row has either a ``page_id`` or a ``doc_id``. A document's source is used as its host. Its
    label is not used as a declared language, so mislabelled documents can be detected.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = parse_html_pages(read_table(spark, data_dir, "pages"))
    combined = union_by_name(
        docs.select("doc_id", "text", col("source").cast("string").alias("host")),
        pages.select("page_id", "text", "host", "declared"),
    )
    return identify_languages(combined, fit_text_model(docs)).select(
        "doc_id",
        "page_id",
        "host",
        "declared",
        "text_language",
        "language",
        "probability",
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the masked language model on all documents and use it to score each one."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_documents(docs, fit_masked_model(docs))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "perplexity")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    checked = find_contamination(docs, benchmark_items)
    return checked.select("doc_id", "contaminated", "item_ids", "score", "similarity")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (Jaccard similarity of at least 0.8 on five-word shingles)."""
    grouped = group_similar_documents(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "component_size")
