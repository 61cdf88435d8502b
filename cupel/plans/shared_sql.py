"""DuckDB SQL fragments shared by the expected-result queries of several jobs."""

from collections.abc import Sequence

CUSTOMER_ATTRIBUTES = """
    address birth_month birth_year gender current_age retirement_age credit_score num_credit_cards
    total_debt yearly_income per_capita_income latitude longitude""".split()
CARD_ATTRIBUTES = """
    client_id card_brand card_type card_number expires cvv has_chip num_cards_issued credit_limit
    acct_open_date year_pin_last_changed card_on_dark_web""".split()
MERCHANT_ATTRIBUTES = "merchant_city merchant_state zip mcc".split()
PAYMENT_VALUE_COLUMNS = (
    "transaction_date amount customer_id card_id use_chip merchant_id".split()
)
DIMENSION_ENTITIES = ("customer", "card", "merchant")

FIRST_RUN = "TIMESTAMP '2025-01-01 00:00:00'"
SECOND_RUN = "TIMESTAMP '2025-01-01 00:20:00'"
OPEN_END = "TIMESTAMP '3000-01-01 00:00:00'"
MONTH = "date_trunc('month', transaction_date)::DATE"
HAS_ALL_IDS = """transaction_id IS NOT NULL AND client_id IS NOT NULL
    AND card_id IS NOT NULL AND merchant_id IS NOT NULL"""

# Sum finite amounts as exact decimals, then add any NaN or infinite amounts.
TOTAL_AMOUNT = """(
    round(sum(CASE WHEN NOT isfinite(amount) THEN 0 ELSE amount END::DECIMAL(30, 8)), 2)::DOUBLE
    + sum(CASE WHEN NOT isfinite(amount) THEN amount ELSE 0 END))"""


def expand_template(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting it for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def any_differs_sql(left: str, right: str, columns: Sequence[str]) -> str:
    return (
        "("
        + expand_template(f"{left}.@ IS DISTINCT FROM {right}.@", columns, " OR ")
        + ")"
    )


def hash_key_sql(*parts: str) -> str:
    return f"md5(to_json([{expand_template('(@)::VARCHAR', parts)}])::VARCHAR)"


def latest(source: str, keys: Sequence[str], attributes: Sequence[str]) -> str:
    """Build SQL for the latest row per non-null key, breaking ties by highest attribute values."""
    return f"""(
        SELECT {expand_template("@", [*keys, *attributes])}, modified_date FROM {source}
        WHERE {expand_template("@ IS NOT NULL", keys, " AND ")}
        QUALIFY row_number() OVER (
            PARTITION BY {expand_template("@", keys)}
            ORDER BY modified_date DESC, {expand_template("@ DESC NULLS LAST", attributes)}) = 1)"""


def with_modified_date_sql(bronze: str, condition: str = "true") -> str:
    return f"(SELECT *, loaded_at AS modified_date FROM {bronze} WHERE {condition})"


def with_month_dates_sql(cards_sql: str) -> str:
    parse_month_template = r"""
        CASE WHEN regexp_full_match(@, '\d{1,2}/\d{4}') THEN try_strptime(@, '%m/%Y')
             WHEN regexp_full_match(@, '\d{1,2}/\d{2}')
                 THEN try_strptime(replace(@, '/', '/20'), '%m/%Y') END::DATE AS @"""
    return f"(SELECT * REPLACE ({expand_template(parse_month_template, ['expires', 'acct_open_date'])}) FROM {cards_sql})"


def latest_customers(condition: str = "true", bronze: str = "bronze_users") -> str:
    return latest(
        with_modified_date_sql(bronze, condition), ["customer_id"], CUSTOMER_ATTRIBUTES
    )


def latest_cards(condition: str = "true", bronze: str = "bronze_cards") -> str:
    return latest(
        with_month_dates_sql(with_modified_date_sql(bronze, condition)),
        ["card_id"],
        CARD_ATTRIBUTES,
    )


def latest_merchants(
    condition: str = "true", bronze: str = "bronze_transactions"
) -> str:
    return latest(
        with_modified_date_sql(bronze, condition), ["merchant_id"], MERCHANT_ATTRIBUTES
    )


def valid_payments_sql(bronze: str = "bronze_transactions") -> str:
    """Build SQL for transactions with no null keys, projected to the fact columns and batch number."""
    return f"""(
        SELECT transaction_id, transaction_date, amount, client_id AS customer_id, card_id,
               use_chip, merchant_id, loaded_at AS modified_date, batch_no
        FROM {bronze} WHERE {HAS_ALL_IDS})"""


def current_versions_sql(dimension: str, key: str) -> str:
    """Build SQL for the latest active version of each key."""
    return f"""(
        SELECT * FROM {dimension} WHERE is_active
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY start_date DESC, surrogate_key DESC) = 1)"""


# Surrogate key lookup for fact row f; NULL unless its business key has exactly one active version.
# Use with expand_template() over DIMENSION_ENTITIES.
ACTIVE_KEY = """(
    SELECT CASE WHEN count(*) = 1 THEN min(surrogate_key) END
    FROM dim_@s d WHERE d.is_active AND d.@_id = f.@_id)"""
