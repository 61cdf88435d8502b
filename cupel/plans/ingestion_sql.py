"""DuckDB SQL queries that compute the expected results of the bronze jobs."""

from cupel.plans.shared_sql import expand_template

# SQL templates that cast a string column to its target type; @ is the column placeholder.
_PARSE_NUMBER = r"""CASE WHEN regexp_full_match(@, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
    AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END"""
_PARSE_BIGINT = (
    r"CASE WHEN regexp_full_match(@, '\s*[+-]?\d+\s*') THEN try_cast(@ AS BIGINT) END"
)
_PARSE_INT = _PARSE_BIGINT.replace("BIGINT", "INTEGER")
_PARSE_MONEY = _PARSE_NUMBER.replace("@", "regexp_replace(@, '[$,]', '', 'g')")
_PARSE_CREDIT_LIMIT = _PARSE_NUMBER.replace("@", "regexp_replace(@, '[$,%]', '', 'g')")
_PARSE_BOOLEAN = """CASE WHEN lower(trim(@)) IN ('true', 't', 'yes', 'y', '1') THEN true
    WHEN lower(trim(@)) IN ('false', 'f', 'no', 'n', '0') THEN false END"""
_PARSE_TIMESTAMP = r"""CASE WHEN regexp_full_match(trim(@), '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
    THEN try_cast(trim(@) AS TIMESTAMP) END"""
TEXT = "@"

# The JSON path and cast template of each column, by source.
LEAF_FIELDS = {
    "users": {
        "customer_id": ("customer.id", _PARSE_BIGINT),
        "address": ("customer.personal.address", TEXT),
        "birth_month": ("customer.personal.birth_month", TEXT),
        "birth_year": ("customer.personal.birth_year", _PARSE_INT),
        "gender": ("customer.personal.gender", TEXT),
        "current_age": ("customer.personal.current_age", _PARSE_INT),
        "retirement_age": ("customer.personal.retirement_age", _PARSE_INT),
        "credit_score": ("customer.financial.credit_score", _PARSE_INT),
        "num_credit_cards": ("customer.financial.num_credit_cards", _PARSE_INT),
        "total_debt": ("customer.financial.total_debt", _PARSE_MONEY),
        "yearly_income": ("customer.financial.yearly_income", _PARSE_MONEY),
        "per_capita_income": ("customer.financial.per_capita_income", _PARSE_MONEY),
        "latitude": ("customer.location.latitude", _PARSE_MONEY),
        "longitude": ("customer.location.longitude", _PARSE_MONEY),
    },
    "cards": {
        "card_id": ("card.id", _PARSE_BIGINT),
        "client_id": ("card.client_id", _PARSE_BIGINT),
        "card_brand": ("card.details.card_brand", TEXT),
        "card_type": ("card.details.card_type", TEXT),
        "card_number": ("card.details.card_number", _PARSE_BIGINT),
        "expires": ("card.details.expires", TEXT),
        "cvv": ("card.details.cvv", _PARSE_INT),
        "has_chip": ("card.details.has_chip", _PARSE_BOOLEAN),
        "num_cards_issued": ("card.history.num_cards_issued", _PARSE_INT),
        "credit_limit": ("card.history.credit_limit", _PARSE_CREDIT_LIMIT),
        "acct_open_date": ("card.history.acct_open_date", TEXT),
        "year_pin_last_changed": ("card.history.year_pin_last_changed", _PARSE_INT),
        "card_on_dark_web": ("card.security.card_on_dark_web", _PARSE_BOOLEAN),
    },
    "transactions": {
        "transaction_id": ("transaction.id", _PARSE_BIGINT),
        "transaction_date": ("transaction.date", _PARSE_TIMESTAMP),
        "amount": ("transaction.amount", _PARSE_MONEY),
        "client_id": ("transaction.client.client_id", _PARSE_BIGINT),
        "card_id": ("transaction.client.card_id", _PARSE_BIGINT),
        "use_chip": ("transaction.client.use_chip", TEXT),
        "merchant_id": ("transaction.merchant.merchant_id", _PARSE_BIGINT),
        "merchant_city": ("transaction.merchant.city", TEXT),
        "merchant_state": ("transaction.merchant.state", TEXT),
        "zip": ("transaction.merchant.zip", _PARSE_NUMBER),
        "mcc": ("transaction.merchant.mcc", _PARSE_INT),
        "errors": ("transaction.errors", TEXT),
    },
}

FILE_SHAPES = r"""(
    SELECT *, CASE WHEN regexp_full_match(body, '\s*') THEN 'blank'
                   WHEN NOT json_valid(body) THEN 'unparsable'
                   WHEN json_type(body) IN ('ARRAY', 'OBJECT') THEN lower(json_type(body))
                   ELSE 'unparsable' END AS shape
    FROM landing_files)"""

# An unparsable file produces a single empty record.
RECORDS = f"""(
    SELECT * EXCLUDE (body), unnest(json_extract(
        CASE shape WHEN 'array' THEN body WHEN 'object' THEN '[' || body || ']'
                   WHEN 'blank' THEN '[]' ELSE '[{{}}]' END, '$[*]')) AS record
    FROM {FILE_SHAPES})"""


def raw_fields_sql(source: str) -> str:
    field_exprs = [
        f"record ->> '$.{path}' AS {name}"
        for name, (path, _) in LEAF_FIELDS[source].items()
    ]
    return f"(SELECT *, {', '.join(field_exprs)} FROM {RECORDS} WHERE src = '{source}')"


def typed_records_sql(source: str, extra_columns: str = "") -> str:
    cast_exprs = [
        f"{expand_template(template, [name])} AS {name}"
        for name, (_, template) in LEAF_FIELDS[source].items()
    ]
    return (
        f"SELECT {', '.join(cast_exprs)} {extra_columns} FROM {raw_fields_sql(source)}"
    )


TYPED_USERS = typed_records_sql("users")
TYPED_CARDS = typed_records_sql("cards")
TYPED_TRANSACTIONS = typed_records_sql("transactions")

GROWTH_PER_RUN = " UNION ALL ".join(f"""
    SELECT '{source}' AS src, run_no, count(*) FILTER (loaded_in = run_no) AS rows_added,
           count(loaded_in) AS rows_total, max({next(iter(fields))}) AS max_id
    FROM (VALUES (1), (2)) runs(run_no)
    LEFT JOIN ({typed_records_sql(source, ", if(batch_no <= 1, 1, 2) AS loaded_in")})
        ON loaded_in <= run_no
    GROUP BY run_no""" for source, fields in LEAF_FIELDS.items())

HIGHEST_IDS = "SELECT * FROM bronze_transactions ORDER BY ALL DESC NULLS LAST LIMIT 200"
