"""Jobs that query, validate, repair or rebuild the SCD2 histories of the gold dimensions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cupel.loads.dimensions import repair_dimension, store_snapshots
from cupel.operators.history import get_current_versions
from cupel.operators.joins import lookup_join, union_with_labels
from cupel.operators.periods import join_overlapping_versions
from cupel.operators.timelines import (
    backfill_history,
    find_invalid_histories,
    build_change_log,
)
from cupel.plans.model import (
    CARD_DIMENSION,
    CUSTOMER_DIMENSION,
    DIMENSION_SPECS,
    MERCHANT_FLOW,
    MERCHANT_DIMENSION,
)
from cupel.plans.workspace import Workspace

# The first day after each of the twelve reporting months of 2023.
REPORTING_DATES = (*[date(2023, month, 1) for month in range(2, 13)], date(2024, 1, 1))

_PERIOD_COLUMNS = ("start_date", "end_date")


def scd2_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every active card version with its owner's current credit score and income.

    Cards with an unknown or inactive owner are kept, with nulls in the owner columns.
    """
    workspace = Workspace(spark, data_dir)
    card_columns = (
        "card_id",
        "client_id",
        "card_brand",
        "card_type",
        "expires",
        "credit_limit",
    )
    cards = workspace.read("dim_cards").where("is_active")
    owners = get_current_versions(
        workspace.read("dim_customers"), ["customer_id"]
    ).selectExpr(
        "customer_id AS client_id",
        "surrogate_key AS customer_sk",
        "credit_score",
        "yearly_income",
    )
    return lookup_join(
        cards.selectExpr("surrogate_key AS card_sk", *card_columns),
        owners,
        ["client_id"],
    )


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys in any dimension with zero or multiple active versions, gaps or overlaps.

    Interrupted or duplicate runs cause these violations, and fact key lookups require exactly one
    active version. Valid business keys are omitted. See :func:`scd2_repair` for the fix.
    """
    workspace = Workspace(spark, data_dir)
    versions_by_table = {
        spec.target: workspace.read(spec.target).selectExpr(
            f"{spec.keys[0]} AS business_id",
            "surrogate_key",
            "is_active",
            *_PERIOD_COLUMNS,
        )
        for spec in DIMENSION_SPECS
    }
    return find_invalid_histories(
        union_with_labels("table_name", versions_by_table),
        ["table_name", "business_id"],
    )


def scd2_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the attributes changed by each new customer version.

    One row per version that has a predecessor. An empty list marks a redundant version.
    """
    return build_change_log(
        Workspace(spark, data_dir).read("dim_customers"), CUSTOMER_DIMENSION
    )


def scd2_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the merchant history from bronze, with one version per change instead of per run.

    A regular run sees only the latest state, so it misses intermediate changes between runs.
    Each backfilled version starts at the load time of its source row.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    versions = backfill_history(workspace.refined(MERCHANT_FLOW), MERCHANT_DIMENSION)
    return workspace.table(MERCHANT_DIMENSION.target).replace(versions).read()


def scd2_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair the card history: merge redundant versions, close gaps, leave one version active.

    Returns a mapping from every stored surrogate key to its replacement key and validity period.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    key_map = workspace.table("dim_cards_key_map")
    repair_dimension(workspace.own_copy("dim_cards"), key_map, CARD_DIMENSION)
    return key_map.read()


def scd2_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dates: Sequence[date] = REPORTING_DATES,
) -> DataFrame:
    """Write a customer snapshot for each reporting date, overwriting that date's partition.

    One row per date and customer with a valid version at the start of that day. Existing snapshots
    for other dates are left unchanged.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    columns = (
        "customer_id",
        "surrogate_key",
        "credit_score",
        "total_debt",
        "yearly_income",
    )
    versions = workspace.read("dim_customers").select(*columns, *_PERIOD_COLUMNS)
    snapshots = store_snapshots(
        workspace.table("customer_snapshots"), versions, ["customer_id"], dates
    )
    return snapshots.read().select("snapshot_date", *columns)


def scd2_joint_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a card's limit and its owner's credit attributes were constant.

    One row per pair of card and owner versions with overlapping validity, so both can be queried
    together at any point in time.
    """
    workspace = Workspace(spark, data_dir)
    cards = workspace.read("dim_cards").selectExpr(
        "surrogate_key AS card_sk",
        "card_id",
        "client_id AS customer_id",
        "credit_limit",
        *_PERIOD_COLUMNS,
    )
    owners = workspace.read("dim_customers").selectExpr(
        "surrogate_key AS customer_sk",
        "customer_id",
        "credit_score",
        "yearly_income",
        *_PERIOD_COLUMNS,
    )
    key_columns = ("card_sk", "customer_sk", "card_id", "customer_id")
    return join_overlapping_versions(cards, owners, "customer_id").select(
        *key_columns,
        "valid_from",
        "valid_to",
        "credit_limit",
        "credit_score",
        "yearly_income",
    )
