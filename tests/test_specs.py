"""Specs are validated on construction rather than during a pipeline run."""

import pytest

from cupel import Field, FlowSpec, SourceSpec, WarehouseSpec
from cupel.functions.parsing import BIGINT
from cupel.plans.model import CARD_PAYMENTS

SHOPS = SourceSpec(
    "shops",
    (Field("shop.id", BIGINT, "shop_id"), Field("shop.place.city"), Field("note")),
)
COPY_FLOW = FlowSpec("bronze_shops", "shops_data")


def test_fields_define_nested_string_schema_and_flat_column_names():
    expected_schema = (
        "struct<shop:struct<id:string,place:struct<city:string>>,note:string>"
    )
    assert SHOPS.record_schema.simpleString() == expected_schema
    assert SHOPS.names == ["shop_id", "city", "note"]


def test_card_payments_spec_has_three_bronze_five_silver_and_four_gold_tables():
    assert [
        len(CARD_PAYMENTS.names(layer)) for layer in ("bronze", "silver", "gold")
    ] == [3, 5, 4]


def test_rejects_table_listed_before_its_dependencies():
    with pytest.raises(
        ValueError, match="shops_data must be listed after bronze_shops"
    ):
        WarehouseSpec("shops", (COPY_FLOW, SHOPS))


def test_rejects_duplicate_tables():
    with pytest.raises(ValueError, match="listed twice"):
        WarehouseSpec("shops", (SHOPS, COPY_FLOW, COPY_FLOW))


def test_streaming_source_must_be_append_only():
    upsert_flow = FlowSpec("bronze_shops", "latest", keys=("shop_id",))
    with pytest.raises(ValueError, match="copy cannot stream latest"):
        WarehouseSpec("shops", (SHOPS, upsert_flow, FlowSpec("latest", "copy")))


def test_duplicate_leaf_field_names_require_alias():
    with pytest.raises(ValueError, match="several fields named id"):
        SourceSpec("sales", (Field("sale.id"), Field("sale.shop.id")))


def test_unknown_name_error_lists_valid_choices():
    with pytest.raises(
        ValueError, match="unknown source 'loans'; choose from cards, users"
    ):
        CARD_PAYMENTS.source("loans")
    with pytest.raises(ValueError, match="unknown table 'dim_loans'"):
        CARD_PAYMENTS.table("dim_loans")
