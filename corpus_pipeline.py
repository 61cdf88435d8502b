"""Five-stage pipeline that turns crawled documents into packed training sequences.

Each stage takes the previous stage's output and the directory of the input tables. All stages
except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from cupel.functions.columns import quoted
from cupel.llm.contamination import find_contamination
from cupel.llm.jaccard import group_similar_documents
from cupel.llm.jobs import production_mixture, read_table
from cupel.llm.mixing import materialize_mixture
from cupel.llm.packing import pack_documents
from cupel.llm.quality import apply_quality_rules
from cupel.llm.tokenizer import Tokenizer
from cupel.sources.scratch import materialize, temporary_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop null, short, repetitive or boilerplate-heavy documents."""
    valid_df = apply_quality_rules(_pack_passthrough_columns(docs, "source")).where(
        "kept"
    )
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return _unpack_passthrough_columns(valid_df, docs).withColumn("n_chars", n_chars)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the lowest id."""
    return _unpack_passthrough_columns(
        group_similar_documents(_pack_passthrough_columns(docs)).where("is_first"), docs
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents without text are kept."""
    flagged_df = find_contamination(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_passthrough_columns(flagged_df.where("NOT contaminated"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled copies keep the original id."""
    return _unpack_passthrough_columns(
        materialize_mixture(
            production_mixture(_pack_passthrough_columns(docs, "source"))
        ),
        docs,
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the token ids into sequences of length 2,048."""
    return pack_documents(docs, Tokenizer.from_file())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_leaks),
    ("source_mixing", mix_sources),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results as Parquet."""
    *early_stages, (_, penultimate_stage), (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables() as materialize_temp:
        for _, stage in early_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        # The result is evaluated lazily from this table, so it must outlive the temporary ones.
        docs = materialize(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _pack_passthrough_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's inputs, nesting non-text columns in a struct to avoid overwrites."""
    passthrough = struct(*[quoted(name) for name in docs.columns if name != "text"])
    return docs.select("doc_id", "text", *required_columns, passthrough.alias("rest"))


def _unpack_passthrough_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    columns = [
        col(name) if name == "text" else col("rest")[name]
        for name in original_df.columns
    ]
    return df.select(*columns).toDF(*original_df.columns)
