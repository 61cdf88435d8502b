"""Table specs of the card-payment warehouse: three sources, five silver flows and a star schema."""

from dataclasses import replace

from pyspark.sql import DataFrame

from cupel.functions.parsing import (
    BIGINT,
    DOUBLE,
    BOOLEAN,
    INT,
    MONEY,
    MONEY_OR_PERCENT,
    TIMESTAMP,
    month_start,
)
from cupel.functions.times import current_utc_timestamp
from cupel.operators.rules import not_null_rules
from cupel.specs import (
    DimensionSpec,
    FactSpec,
    Field,
    FlowSpec,
    Link,
    SourceSpec,
    WarehouseSpec,
)

# Record schemas of the three sources, with the path and type of each leaf field.
USERS = SourceSpec(
    "users",
    (
        Field("customer.id", BIGINT, "customer_id"),
        Field("customer.personal.address"),
        Field("customer.personal.birth_month"),
        Field("customer.personal.birth_year", INT),
        Field("customer.personal.gender"),
        Field("customer.personal.current_age", INT),
        Field("customer.personal.retirement_age", INT),
        Field("customer.financial.credit_score", INT),
        Field("customer.financial.num_credit_cards", INT),
        Field("customer.financial.total_debt", MONEY),
        Field("customer.financial.yearly_income", MONEY),
        Field("customer.financial.per_capita_income", MONEY),
        Field("customer.location.latitude", MONEY),
        Field("customer.location.longitude", MONEY),
    ),
)
CARDS = SourceSpec(
    "cards",
    (
        Field("card.id", BIGINT, "card_id"),
        Field("card.client_id", BIGINT),
        Field("card.details.card_brand"),
        Field("card.details.card_type"),
        Field("card.details.card_number", BIGINT),
        Field("card.details.expires"),
        Field("card.details.cvv", INT),
        Field("card.details.has_chip", BOOLEAN),
        Field("card.history.num_cards_issued", INT),
        Field("card.history.credit_limit", MONEY_OR_PERCENT),
        Field("card.history.acct_open_date"),
        Field("card.history.year_pin_last_changed", INT),
        Field("card.security.card_on_dark_web", BOOLEAN),
    ),
)
TRANSACTIONS = SourceSpec(
    "transactions",
    (
        Field("transaction.id", BIGINT, "transaction_id"),
        Field("transaction.date", TIMESTAMP, "transaction_date"),
        Field("transaction.amount", MONEY),
        Field("transaction.client.client_id", BIGINT),
        Field("transaction.client.card_id", BIGINT),
        Field("transaction.client.use_chip"),
        Field("transaction.merchant.merchant_id", BIGINT),
        Field("transaction.merchant.city", alias="merchant_city"),
        Field("transaction.merchant.state", alias="merchant_state"),
        Field("transaction.merchant.zip", DOUBLE),
        Field("transaction.merchant.mcc", INT),
        Field("transaction.errors"),
    ),
)
SOURCES = (CARDS, USERS, TRANSACTIONS)

# Merchant attributes arrive on each transaction and are stored in a dimension, not the fact table.
MERCHANT_ATTRIBUTES = ("merchant_city", "merchant_state", "zip", "mcc")
PAYMENT_VALUE_COLUMNS = (
    "transaction_date",
    "amount",
    "customer_id",
    "card_id",
    "use_chip",
    "merchant_id",
)


def customer_rows(bronze: DataFrame) -> DataFrame:
    return _select_with_modified_date(bronze, *USERS.names)


def card_rows(bronze: DataFrame) -> DataFrame:
    month_columns = {name: month_start(name) for name in ("expires", "acct_open_date")}
    return _select_with_modified_date(bronze, *CARDS.names).withColumns(month_columns)


def merchant_rows(bronze: DataFrame, *more: str) -> DataFrame:
    return _select_with_modified_date(
        bronze, "merchant_id", *MERCHANT_ATTRIBUTES, *more
    )


def payment_rows(bronze: DataFrame, *more: str) -> DataFrame:
    payments = bronze.withColumnRenamed("client_id", "customer_id")
    return _select_with_modified_date(
        payments, "transaction_id", *PAYMENT_VALUE_COLUMNS, *more
    )


def _select_with_modified_date(bronze: DataFrame, *columns: str) -> DataFrame:
    """Select columns plus ingestion time as ``modified_date``, so silver replays preserve order."""
    return bronze.selectExpr(*columns, "loaded_at AS modified_date")


def _payments_with_processing_time(bronze: DataFrame) -> DataFrame:
    return payment_rows(bronze).withColumn("modified_date", current_utc_timestamp())


# Not-null checks on the ids required by the fact table, keyed by rule name.
PAYMENT_RULES = {
    "rule_1": "transaction_id IS NOT NULL",
    "rule_2": "customer_id IS NOT NULL",
    "rule_3": "card_id IS NOT NULL",
    "rule_4": "merchant_id IS NOT NULL",
}

STAGING_FLOW = FlowSpec("bronze_transactions", "stage_transactions")
PAYMENT_FLOW = FlowSpec(
    "stage_transactions", "transactions_data", payment_rows, PAYMENT_RULES
)
MERCHANT_FLOW = FlowSpec(
    "bronze_transactions",
    "merchants_data",
    merchant_rows,
    not_null_rules("merchant_id"),
    ("merchant_id",),
)
CARD_FLOW = FlowSpec(
    "bronze_cards", "cards_data", card_rows, not_null_rules("card_id"), ("card_id",)
)
CUSTOMER_FLOW = FlowSpec(
    "bronze_users",
    "customers_data",
    customer_rows,
    not_null_rules("customer_id"),
    ("customer_id",),
)
KEYED_FLOWS = (MERCHANT_FLOW, CARD_FLOW, CUSTOMER_FLOW)

# Reads payments directly from bronze, for jobs that do not need the staging table.
UNSTAGED_PAYMENT_FLOW = replace(PAYMENT_FLOW, source="bronze_transactions")

MERCHANT_DIMENSION = DimensionSpec("merchants_data", "dim_merchants", ("merchant_id",))
CARD_DIMENSION = DimensionSpec("cards_data", "dim_cards", ("card_id",))
CUSTOMER_DIMENSION = DimensionSpec("customers_data", "dim_customers", ("customer_id",))
DIMENSION_SPECS = (MERCHANT_DIMENSION, CARD_DIMENSION, CUSTOMER_DIMENSION)

CUSTOMER_LINK = Link("dim_customers", "customer_id", "customer_sk")
CARD_LINK = Link("dim_cards", "card_id", "card_sk")
MERCHANT_LINK = Link("dim_merchants", "merchant_id", "merchant_sk")
FACT = FactSpec(
    "transactions_data",
    "fact_transactions",
    keys=("transaction_id",),
    links=(CUSTOMER_LINK, CARD_LINK, MERCHANT_LINK),
)

CARD_PAYMENTS = WarehouseSpec(
    "card_payments",
    (*SOURCES, STAGING_FLOW, PAYMENT_FLOW, *KEYED_FLOWS, *DIMENSION_SPECS, FACT),
)

# Minimal pipeline for long-running streams; payments get a processing-time timestamp in silver.
LIVE_PAYMENTS = WarehouseSpec(
    "live_payments",
    (
        TRANSACTIONS,
        replace(UNSTAGED_PAYMENT_FLOW, shape=_payments_with_processing_time),
    ),
)
