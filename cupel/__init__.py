"""Cupel loads nested JSON files into a star schema with history, using Spark and Parquet."""

from cupel.session import build_session
from cupel.specs import (
    DimensionSpec,
    FactSpec,
    Field,
    FlowSpec,
    Link,
    SourceSpec,
    WarehouseSpec,
)
from cupel.warehouse import LoadFailed, Run, Warehouse

__all__ = [
    "DimensionSpec",
    "FactSpec",
    "Field",
    "FlowSpec",
    "Link",
    "LoadFailed",
    "Run",
    "SourceSpec",
    "Warehouse",
    "WarehouseSpec",
    "build_session",
]
