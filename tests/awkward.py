"""Small edge-case tables with ties, nulls, NaN, duplicates, malformed files and invalid histories.

All data is synthetic, including the card numbers and corrupt files. Values are drawn from short
lists to force collisions, and keys are skewed so that one id has about a third of each table's rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from cupel.plans.inputs import INPUT_SCHEMAS
from cupel.plans.model import SOURCES
from cupel.specs import SourceSpec
from tests.support import append_rows

NAN, INFINITY = float("nan"), float("inf")

# Ids start where a double can no longer distinguish consecutive integers.
DOUBLE_PRECISION_LIMIT = 2**53

# This time falls in New York's DST gap, so any conversion through local time shifts it.
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)

TIMESTAMPS = [DST_GAP_TIMESTAMP + timedelta(days=day) for day in (-30, 0, 60, 200, 400)]
BOUNDARY_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59),
    datetime(2023, 2, 1),
    DST_GAP_TIMESTAMP,
    DST_GAP_TIMESTAMP + timedelta(microseconds=1),
    DST_GAP_TIMESTAMP + timedelta(hours=1),
    datetime(2023, 4, 1),
    datetime(2023, 9, 9, 9, 9, 9),
]
MONTHS = [
    "02/2026",
    "2/2026",
    "02/26",
    "2026",
    "13/2026",
    "0/2026",
    "2/2026\n",
    " 2/26",
    "",
    None,
]
CITIES = ["Bél", "Bél", "bel", "Ａ", "\U0001f3d9", "", None]

RAW_VALUES_BY_TYPE = {
    "bigint": [
        "1",
        "2",
        "3",
        4,
        " 2 ",
        "+3",
        "004",
        "5",
        "6",
        "abc",
        "1.0",
        "",
        str(2**63),
        None,
    ],
    "int": ["7", 8, "-7", " 0042 ", str(2**31), "4x", "1e2", "", None],
    "double": [
        "$-1,077.50",
        "$90%",
        "00601",
        12.5,
        "1e3",
        " 2.5 ",
        "NaN",
        "1e999",
        "1d",
        "",
        None,
    ],
    "boolean": ["YES", "No", " y ", "0", True, "maybe", "", None],
    "timestamp_ntz": [
        "2023-03-12 02:30:00",
        "2024-10-01T08:00:01.25",
        " 2024-10-01 ",
        "2024-02-30 10:00:00",
        "01.10.2024 08:00",
        "2024",
        None,
    ],
    "string": ["02/26", "2/2026", 'say "é"\n\\', 7, " ", None],
}


class _EdgeCaseGenerator(random.Random):
    def id(self, cardinality: int, null_rate: float = 0.0) -> int | None:
        if self.random() < null_rate:
            return None
        return (
            DOUBLE_PRECISION_LIMIT
            if self.random() < 1 / 3
            else DOUBLE_PRECISION_LIMIT + self.randrange(1, cardinality)
        )

    def of(self, *values):
        return self.choice(values)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.85 else self.choice(alternatives)

    def moment(self) -> datetime | None:
        start = self.of(
            DST_GAP_TIMESTAMP,
            DST_GAP_TIMESTAMP,
            datetime(2023, 3, 31, 23, 30),
            BOUNDARY_TIMESTAMPS[0],
        )
        offset = timedelta(
            days=self.of(0, 0, 0, 1, 30, 31), minutes=self.of(0, 1, 30, 60, 91, 700)
        )
        return self.mostly(start + offset, None, datetime(2034, 1, 1))

    def amount(self) -> float | None:
        outlier = (
            self.of(NAN, INFINITY, -INFINITY, 2.5e10) if self.random() < 0.1 else None
        )
        return self.mostly(
            self.of(0.1, 19.99, 19.99, -19.99, -0.1), outlier, 0.0, 1.005, -0.004
        )

    def delivery(self) -> dict:
        return {
            "batch_no": self.of(0, 1, 1, 2, 5),
            "loaded_at": self.choice(TIMESTAMPS),
        }

    def customer(self) -> dict:
        return {
            "address": self.mostly("1 Test Way", "1 test way", "1 Test Way\n", None),
            "gender": self.mostly("Female", "female", None),
            "current_age": self.mostly(40, None),
            "credit_score": self.of(649, 650, 650, -1, None),
            "total_debt": self.mostly(0.0, NAN),
            "yearly_income": self.mostly(30000.5, NAN, INFINITY, None),
        }

    def card(self) -> dict:
        return {
            "client_id": self.mostly(
                DOUBLE_PRECISION_LIMIT,
                DOUBLE_PRECISION_LIMIT + 1,
                DOUBLE_PRECISION_LIMIT + 2,
                DOUBLE_PRECISION_LIMIT + 99,
                None,
            ),
            "card_brand": self.mostly("Aster", None),
            "card_type": self.mostly("Debit", "Credit", None),
            "card_number": 1,
            "credit_limit": self.mostly(20.25, 0.0, -5.0, NAN, None),
            "card_on_dark_web": self.mostly(False, True, None),
        }

    def merchant(self) -> dict:
        return {
            "merchant_city": self.choice(CITIES),
            "merchant_state": self.mostly("QA", "QB", None),
            "zip": self.mostly(601.0, NAN, None),
            "mcc": self.mostly(1100, 2200, None),
        }

    def payment(self, customer_col: str, null_rate: float) -> dict:
        card_id = self.id(40, null_rate)
        customer_id = (
            self.mostly(card_id, self.id(40, 2 * null_rate), card_id + 1)
            if card_id
            else self.id(40, null_rate)
        )
        return {
            "transaction_id": self.id(400, null_rate),
            "transaction_date": self.moment(),
            "amount": self.amount(),
            customer_col: customer_id,
            "card_id": card_id,
            "use_chip": self.mostly("Chip", "Swipe ", "", None),
            "merchant_id": self.id(25, null_rate),
        }

    def versions(self, key_col: str, make_attributes) -> list[dict]:
        return [
            {
                "surrogate_key": f"{key_col}-{index}",
                key_col: self.id(35),
                **make_attributes(),
                "modified_date": self.choice(TIMESTAMPS),
                "is_active": self.random() < 0.6,
                "start_date": self.choice(BOUNDARY_TIMESTAMPS),
                "end_date": self.of(
                    self.choice(BOUNDARY_TIMESTAMPS), datetime(3000, 1, 1)
                ),
            }
            for index in range(90)
        ]

    def attempt(self) -> dict:
        start = self.of(DST_GAP_TIMESTAMP, datetime(2024, 9, 23), datetime(2024, 9, 30))
        start += timedelta(minutes=self.of(-45, 0, 0, 45, 3000))
        duration = timedelta(seconds=self.of(-1, 0, 0.25, 2700, 200000))
        return {
            "run_id": self.randrange(6),
            "job_id": self.id(4),
            "task_key": self.mostly("load", "Load"),
            "attempt": self.of(1, 2),
            "target_table": self.of("a", "A", "b", None),
            "compute_name": self.of("pool", "pool ", None),
            "period_start_time": start,
            "period_end_time": self.mostly(start + duration, None),
            "run_status": self.of(
                "SUCCESS", "SUCCESS", "FAILED", "FAILED", "failed", None
            ),
            "record_count": self.of(0, 33, 100, 100, 100, 300, 301, None),
        }

    def record(self, source: SourceSpec) -> dict:
        record = {}
        for leaf in source.fields:
            *struct_names, name = leaf.path.split(".")
            parent = record
            for struct_name in struct_names:
                parent = parent.setdefault(struct_name, {})
            key = name if self.random() < 0.97 else name.upper()
            parent[key] = self.choice(RAW_VALUES_BY_TYPE[leaf.parser.sql_type])
        (root,) = record.values()
        if self.random() < 0.2:
            struct_names = [
                name for name, value in root.items() if isinstance(value, dict)
            ]
            root[self.choice(struct_names)] = self.of(
                None, {}, '{"id": "1"}', [1], {"more": {"x": 1}}
            )
        return self.mostly(record, {**record, "note": "[{"}, record, {})

    def body(self, source: SourceSpec) -> str:
        records = [self.record(source) for _ in range(self.randrange(2, 25))]
        return json.dumps(records, indent=1, ensure_ascii=self.random() < 0.5)

    def files(self) -> list[dict]:
        bodies = [("loans", "{}"), ("loans", "{}")]
        for source in SOURCES:
            json_array = self.body(source)
            json_object = json.dumps(self.record(source))
            malformed_or_empty = [
                json_array[:-9],
                json_object[:-1],
                "upload failed",
                "42",
                "null",
                "",
                " \n",
                "[]",
                "[]",
            ]
            well_formed = [
                json_array,
                json_array,
                f"\n {json_object}",
                *[self.body(source) for _ in range(7)],
            ]
            bodies += [(source.name, body) for body in well_formed + malformed_or_empty]
        self.shuffle(bodies)
        return [
            {
                "file_id": DOUBLE_PRECISION_LIMIT + index if index else -1,
                "src": source,
                "batch_no": self.of(0, 1, 2, 3),
                "arrived_at": self.choice(TIMESTAMPS),
                "body": body,
            }
            for index, (source, body) in enumerate(bodies)
        ]

    def with_copies(self, count: int, make_row) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return self.sample(rows + self.choices(rows, k=count // 5), count + count // 5)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    gen = _EdgeCaseGenerator(seed)

    def make_fact() -> dict:
        surrogate_keys = {
            f"{dimension}_sk": gen.mostly(f"{dimension}_id-{gen.randrange(95)}", None)
            for dimension in ("customer", "card", "merchant")
        }
        return {
            **gen.payment("customer_id", 0),
            "modified_date": gen.choice(TIMESTAMPS),
            **surrogate_keys,
        }

    facts = gen.with_copies(250, make_fact)

    def make_transaction() -> dict:
        existing_fact = gen.choice(facts)
        payment = gen.mostly(
            gen.payment("client_id", 0.05),
            {**existing_fact, "client_id": existing_fact["customer_id"]},
        )
        errors = gen.of(
            None, None, "", "  ", "\t", "bad pin", " bad pin,,Bad pin, bad pin ", ","
        )
        return {**payment, **gen.merchant(), "errors": errors, **gen.delivery()}

    def make_card() -> dict:
        months = {
            "expires": gen.choice(MONTHS),
            "acct_open_date": gen.mostly(None, *MONTHS),
        }
        return {"card_id": gen.id(30, 0.05), **gen.card(), **months, **gen.delivery()}

    def make_user() -> dict:
        return {"customer_id": gen.id(30, 0.05), **gen.customer(), **gen.delivery()}

    def make_dim_card() -> dict:
        return {
            **gen.card(),
            "expires": gen.mostly(date(2026, 2, 1), date(2023, 3, 1), None),
        }

    return {
        "landing_files": gen.files(),
        "bronze_users": gen.with_copies(120, make_user),
        "bronze_cards": gen.with_copies(100, make_card),
        "bronze_transactions": gen.with_copies(400, make_transaction),
        "dim_customers": gen.versions("customer_id", gen.customer),
        "dim_cards": gen.versions("card_id", make_dim_card),
        "dim_merchants": gen.versions("merchant_id", gen.merchant),
        "fact_transactions": facts,
        "task_runs": gen.with_copies(400, gen.attempt),
    }


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    for table, rows in generate_edge_case_rows(seed).items():
        append_rows(data_dir, table, rows[::2])
        append_rows(data_dir, table, rows[1::2])
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for table in INPUT_SCHEMAS:
        append_rows(data_dir, table, [])
    return str(data_dir)
