"""Job input tables, read from a directory of Parquet tables or from a warehouse root."""

from pyspark.sql import SparkSession

from cupel.plans.model import CARD_PAYMENTS
from cupel.run_log import TaskRuns
from cupel.sources.landing import LandingArchive
from cupel.sources.readers import ParquetSource, Table
from cupel.sources.storage import Storage
from cupel.warehouse import Warehouse

_CUSTOMER_DDL = """
    customer_id bigint, address string, birth_month string, birth_year int, gender string,
    current_age int, retirement_age int, credit_score int, num_credit_cards int, total_debt double,
    yearly_income double, per_capita_income double, latitude double, longitude double"""
_CARD_DDL = """
    card_id bigint, client_id bigint, card_brand string, card_type string, card_number bigint,
    expires {month}, cvv int, has_chip boolean, num_cards_issued int, credit_limit double,
    acct_open_date {month}, year_pin_last_changed int, card_on_dark_web boolean"""
_MERCHANT_DDL = "merchant_id bigint, merchant_city string, merchant_state string, zip double, mcc int"
_BATCH_DDL = "batch_no int, loaded_at timestamp_ntz"
_VALIDITY_DDL = """
    modified_date timestamp_ntz, is_active boolean, start_date timestamp_ntz,
    end_date timestamp_ntz"""

INPUT_SCHEMAS = {
    # An archive with the raw contents of each landing file. Batch 1 is the full extract.
    "landing_files": """
        file_id bigint, src string, batch_no int, arrived_at timestamp_ntz, body string""",
    # One typed row per source record, before validation.
    "bronze_users": f"{_CUSTOMER_DDL}, {_BATCH_DDL}",
    "bronze_cards": f"{_CARD_DDL.format(month='string')}, {_BATCH_DDL}",
    "bronze_transactions": f"""
        transaction_id bigint, transaction_date timestamp_ntz, amount double, client_id bigint,
        card_id bigint, use_chip string, {_MERCHANT_DDL}, errors string, {_BATCH_DDL}""",
    # One row per SCD2 version.
    "dim_customers": f"surrogate_key string, {_CUSTOMER_DDL}, {_VALIDITY_DDL}",
    "dim_cards": f"surrogate_key string, {_CARD_DDL.format(month='date')}, {_VALIDITY_DDL}",
    "dim_merchants": f"surrogate_key string, {_MERCHANT_DDL}, {_VALIDITY_DDL}",
    # One row per loaded payment; a refund has a negative amount.
    "fact_transactions": """
        transaction_id bigint, transaction_date timestamp_ntz, amount double, customer_id bigint,
        card_id bigint, use_chip string, merchant_id bigint, modified_date timestamp_ntz,
        customer_sk string, card_sk string, merchant_sk string""",
    # The scheduler log, with one row per task attempt.
    "task_runs": """
        run_id bigint, job_id bigint, task_key string, attempt int, target_table string,
        compute_name string, period_start_time timestamp_ntz, period_end_time timestamp_ntz,
        run_status string, record_count bigint, error_text string""",
}


def open_input(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Open ``<data_dir>/<name>.parquet``, falling back to the warehouse table in ``data_dir``.

    A warehouse exposes its landing folders as ``landing_files`` and its run log as ``task_runs``.
    """
    storage = Storage(spark, data_dir)
    path = f"{data_dir}/{name}.parquet"
    if storage.exists(path):
        return ParquetSource(spark, path, INPUT_SCHEMAS[name])

    warehouse = Warehouse(spark, CARD_PAYMENTS, data_dir)
    if name == "landing_files":
        table = LandingArchive(spark, warehouse.landing)
    elif name == "task_runs":
        table = TaskRuns(warehouse.run_log)
    elif name in CARD_PAYMENTS.names("bronze"):
        table = ParquetSource(spark, warehouse.path(name), INPUT_SCHEMAS[name])
    else:
        table = warehouse.table(name)
    if not storage.exists(table.path):
        raise FileNotFoundError(f"{name} is neither at {path} nor at {table.path}")
    return table
