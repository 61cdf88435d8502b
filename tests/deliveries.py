"""JSON deliveries for a warehouse. All customers, cards and payments are made up for the tests."""

import json
from pathlib import Path
from uuid import uuid4

from cupel.sources.landing import get_source_dir


def customer(customer_id: int, credit_score: int = 700) -> dict:
    financial = {"credit_score": str(credit_score), "yearly_income": "$41,000"}
    return {
        "customer": {
            "id": str(customer_id),
            "personal": {"gender": "Male"},
            "financial": financial,
        }
    }


def card(card_id: int, credit_limit: str = "$1,000") -> dict:
    details = {"expires": "02/2026", "has_chip": "YES"}
    history = {"credit_limit": credit_limit}
    return {
        "card": {
            "id": str(card_id),
            "client_id": "1",
            "details": details,
            "history": history,
        }
    }


def payment(
    transaction_id: int | None, payer: int | None = 1, city: str = "Ava"
) -> dict:
    """Build a transaction at merchant 1, using ``payer`` as both the customer id and card id."""
    return {
        "transaction": {
            "id": transaction_id,
            "date": "2024-10-01 08:30:00",
            "amount": "$12.50",
            "client": {"client_id": payer, "card_id": payer, "use_chip": "Chip"},
            "merchant": {"merchant_id": "1", "city": city, "mcc": "5411"},
        }
    }


def write_landing_file(
    landing_dir: str | Path, source: str, content: str | dict | list
) -> Path:
    """Write a file atomically, as a producer should: use a hidden name first, then rename it."""
    source_dir = Path(get_source_dir(str(landing_dir), source))
    source_dir.mkdir(parents=True, exist_ok=True)
    temp_path = source_dir / f"_{uuid4().hex}"
    temp_path.write_text(
        content if isinstance(content, str) else json.dumps(content, indent=2)
    )
    return temp_path.rename(source_dir / f"{uuid4().hex}.json")
