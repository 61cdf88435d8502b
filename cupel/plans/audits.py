"""Data quality audits for each layer: input validation, reconciliation and consistency checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from cupel.functions.money import to_cents, to_dollars, sum_dollars
from cupel.operators.deliveries import (
    audit_files,
    count_cast_outcomes,
    detect_schema_drift,
)
from cupel.operators.joins import (
    lookup_join,
    split_by_duplicate_keys,
    union_by_name,
    union_with_labels,
)
from cupel.operators.profile import profile_columns
from cupel.operators.ranking import first_per_key
from cupel.operators.rules import passes_all_rules
from cupel.plans.model import (
    FACT,
    MERCHANT_ATTRIBUTES,
    PAYMENT_RULES,
    PAYMENT_VALUE_COLUMNS,
    SOURCES,
    TRANSACTIONS,
    payment_rows,
)
from cupel.plans.workspace import Workspace
from cupel.sources.scratch import materialize


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's JSON shape, record count and the file it duplicates, if any.

    The shape is 'array', 'object', 'blank' or 'unparsable'. Run this before a load: ingestion
    loses the records in a truncated file and does not deduplicate files that were sent twice.
    """
    return audit_files(
        Workspace(spark, data_dir).read("landing_files").drop("arrived_at")
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that become null when cast, per source and typed column.

    In bronze, failed casts are indistinguishable from missing values. This report counts them
    separately and includes the minimum failing raw string as an example.
    """
    landing_files = Workspace(spark, data_dir).read("landing_files")
    return union_by_name(
        *[count_cast_outcomes(landing_files, source) for source in SOURCES]
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undeclared and missing fields in landing files, relative to the declared schemas.

    A fixed schema keeps upstream changes from breaking the load, but also hides them. Returns one
    row per source, field and drift type, with affected record and file counts and first-seen time.
    """
    landing_files = Workspace(spark, data_dir).read("landing_files")
    return union_by_name(
        *[detect_schema_drift(landing_files, source) for source in SOURCES]
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile transaction columns per batch: null count, distinct count and top value frequency.

    All counts are exact. A sudden change between batches usually indicates an upstream problem.
    """
    bronze = Workspace(spark, data_dir).read("bronze_transactions")
    return profile_columns(bronze, TRANSACTIONS.names, ["batch_no"])


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's row counts and amounts by outcome: dropped, already loaded or inserted.

    Every bronze transaction has exactly one outcome, so the counts and amounts add up to the
    bronze totals.
    """
    workspace = Workspace(spark, data_dir)
    payments = payment_rows(workspace.read("bronze_transactions"), "batch_no")
    loaded_keys = (
        workspace.read(FACT.target)
        .select(*FACT.keys)
        .distinct()
        .withColumn("loaded", lit(True))
    )
    outcome_if_valid = when(col("loaded"), "already_loaded").otherwise("inserted")
    outcome = when(passes_all_rules(PAYMENT_RULES), outcome_if_valid).otherwise(
        "dropped"
    )
    return (
        lookup_join(payments, loaded_keys, FACT.keys)
        .groupBy("batch_no", outcome.alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("transaction_id").alias("distinct_ids"),
            sum_dollars("amount").alias("total_amount"),
        )
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs that occur more than once across gold and bronze.

    Multiple variants indicate a correction. An insert-only merge ignores corrections to existing
    IDs and loads both rows for a new ID. Returns one row per duplicate ID, with its row count in
    each table and its minimum and maximum amount.
    """
    workspace = Workspace(spark, data_dir)
    combined = union_by_name(
        workspace.read(FACT.target).withColumn("in_fact", lit(True)),
        payment_rows(workspace.read("bronze_transactions")).withColumn(
            "in_fact", lit(False)
        ),
    )
    _, duplicates = split_by_duplicate_keys(combined, FACT.keys)
    variants = duplicates.groupBy("transaction_id", *PAYMENT_VALUE_COLUMNS).agg(
        expr("count_if(in_fact) AS fact_rows"),
        expr("count_if(NOT in_fact) AS bronze_rows"),
    )
    return (
        variants.groupBy("transaction_id")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("bronze_rows").alias("bronze_rows"),
            count("*").alias("variants"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .where("fact_rows + bronze_rows > 1")
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and card IDs that transactions reference but that are missing from master data.

    Their facts cannot be linked to a dimension. Returns one row per entity type and ID, with the
    affected row count, date range and total amount.
    """
    workspace = Workspace(spark, data_dir)
    master_tables = {
        "customer": ("bronze_users", "dim_customers"),
        "card": ("bronze_cards", "dim_cards"),
    }
    known_ids = {
        entity: union_by_name(
            *[
                workspace.read(name).selectExpr(f"{entity}_id AS business_id")
                for name in names
            ]
        )
        for entity, names in master_tables.items()
    }
    id_columns = [col(f"{entity}_id").alias(entity) for entity in master_tables]
    referenced_ids = (
        payment_rows(workspace.read("bronze_transactions"))
        .unpivot(["transaction_date", "amount"], id_columns, "kind", "business_id")
        .where("business_id IS NOT NULL")
        .groupBy("kind", "business_id")
        .agg(
            count("*").alias("row_count"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            sum_dollars("amount").alias("total_amount"),
        )
    )
    return referenced_ids.join(
        union_with_labels("kind", known_ids).distinct(), ["kind", "business_id"], "anti"
    )


def merchant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants with conflicting attributes across their transactions.

    Deduplicating these merchants to one row each loses information. ``tied_variants`` above 1
    means that the silver row was chosen by the tiebreaker alone. ``usual_city`` is the most
    frequent city in the merchant's transactions.
    """
    variants = materialize(
        Workspace(spark, data_dir)
        .read("bronze_transactions")
        .where("merchant_id IS NOT NULL")
        .groupBy("merchant_id", *MERCHANT_ATTRIBUTES)
        .agg(count("*").alias("rows"), F.max("loaded_at").alias("last_seen"))
    )
    conflicts = (
        variants.groupBy("merchant_id", "last_seen")
        .agg(F.sum("rows").alias("rows"), count("*").alias("variants"))
        .groupBy("merchant_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("variants").alias("variants"),
            max_by("variants", "last_seen").alias("tied_variants"),
        )
        .where("variants > 1")
    )
    city_counts = (
        variants.where("merchant_city IS NOT NULL")
        .groupBy("merchant_id", col("merchant_city").alias("usual_city"))
        .agg(F.sum("rows").alias("usual_city_rows"))
    )
    top_cities = first_per_key(
        city_counts, ["merchant_id"], [desc("usual_city_rows"), "usual_city"]
    )
    return conflicts.join(top_cities, "merchant_id", "left").fillna(
        {"usual_city_rows": 0}
    )


def fact_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the fact table's foreign keys for each dimension.

    Keys are classified as 'unlinked' (null), 'dangling' (no matching version), 'wrong_id' (a version
    of another business key), 'expired' or 'active'. Dangling and wrong keys indicate corruption.
    Expired versions are normal for older facts.
    """
    workspace = Workspace(spark, data_dir)
    foreign_keys, versions = [], {}
    for link in FACT.links:
        key_columns = col(link.business_key).alias("id"), col(link.key_column).alias(
            "surrogate_key"
        )
        foreign_keys.append(
            struct(lit(link.dimension).alias("table_name"), *key_columns)
        )
        version_columns = (
            "surrogate_key",
            f"{link.business_key} AS version_of",
            "is_active",
        )
        versions[link.dimension] = workspace.read(link.dimension).selectExpr(
            *version_columns
        )
    key_totals = (
        workspace.read(FACT.target)
        .select(to_cents("amount").alias("cents"), inline(array(*foreign_keys)))
        .groupBy("table_name", "id", "surrogate_key")
        .agg(count("*").alias("rows"), F.sum("cents").alias("cents"))
    )
    link_state = """
        CASE WHEN surrogate_key IS NULL THEN 'unlinked'
             WHEN version_of IS NULL THEN 'dangling'
             WHEN version_of != id THEN 'wrong_id'
             WHEN is_active THEN 'active'
             ELSE 'expired' END"""
    return (
        lookup_join(
            key_totals,
            union_with_labels("table_name", versions),
            ["table_name", "surrogate_key"],
        )
        .withColumn("link_state", expr(link_state))
        .groupBy("table_name", "link_state")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            to_dollars(F.sum("cents")).alias("total_amount"),
        )
    )
