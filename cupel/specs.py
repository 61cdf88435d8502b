"""Declarative specs that define the inputs and load strategy of each warehouse table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from cupel.functions.parsing import TEXT, Parser


@dataclass(frozen=True)
class Field:
    """A leaf field of a JSON record. Its column uses the field name unless ``alias`` is given."""

    path: str
    parser: Parser = TEXT
    alias: str | None = None

    @property
    def name(self) -> str:
        return self.alias or self.path.rpartition(".")[2]


@dataclass(frozen=True)
class SourceSpec:
    """A source of nested JSON files and the flattened bronze table that it feeds."""

    name: str
    fields: tuple[Field, ...]

    layer = "bronze"
    inputs = ()

    def __post_init__(self) -> None:
        if duplicates := sorted(
            {name for name in self.names if self.names.count(name) > 1}
        ):
            raise ValueError(
                f"{self.name} has several fields named {duplicates[0]}; use an alias"
            )

    @property
    def target(self) -> str:
        return f"bronze_{self.name}"

    @property
    def names(self) -> list[str]:
        return [leaf.name for leaf in self.fields]

    @property
    def record_schema(self) -> StructType:
        """The nested record schema. All leaf fields are strings so that no value is rejected."""
        root = StructType()
        for leaf in self.fields:
            *struct_names, name = leaf.path.split(".")
            parent = root
            for struct_name in struct_names:
                if struct_name not in parent.names:
                    parent.add(StructField(struct_name, StructType()))
                parent = parent[struct_name].dataType
            parent.add(StructField(name, StringType()))
        return root

    def columns(self) -> list[Column]:
        """Return the expressions that flatten a record into typed columns."""
        return [leaf.parser(leaf.path).alias(leaf.name) for leaf in self.fields]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class FlowSpec:
    """A stream into a silver table that transforms rows and drops those that fail validation.

    ``rules`` maps rule names to SQL predicates on the transformed row. Without ``keys``, rows are
    appended. With ``keys``, rows are upserted, keeping the one with the latest ``stamp`` per key
    (SCD type 1).
    """

    source: str
    target: str
    shape: Callable[[DataFrame], DataFrame] = unchanged
    rules: Mapping[str, str] = field(default_factory=dict)
    keys: tuple[str, ...] = ()
    stamp: str = "modified_date"

    layer = "silver"

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.source,)


@dataclass(frozen=True)
class DimensionSpec:
    """A gold dimension table with one row per version of each key (SCD type 2).

    A change in any source column other than ``stamp`` and the ``untracked`` columns creates a new
    version. Surrogate keys are deterministic hashes that are stable across rebuilds, or UUIDs if
    ``random_keys`` is set.
    """

    source: str
    target: str
    keys: tuple[str, ...]
    stamp: str = "modified_date"
    untracked: tuple[str, ...] = ()
    random_keys: bool = False

    layer = "gold"

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.source,)


@dataclass(frozen=True)
class Link:
    """A foreign key from a fact's ``key_column`` to a ``business_key`` version in ``dimension``."""

    dimension: str
    business_key: str
    key_column: str


@dataclass(frozen=True)
class FactSpec:
    """A gold fact table that inserts rows with new ``keys`` and looks up their dimension keys.

    Rows with duplicate keys within one load are all inserted unless ``drop_repeats`` is set.
    """

    source: str
    target: str
    keys: tuple[str, ...]
    links: tuple[Link, ...]
    stamp: str = "modified_date"
    drop_repeats: bool = False

    layer = "gold"

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.source, *[link.dimension for link in self.links])

    @property
    def key_columns(self) -> list[str]:
        return [link.key_column for link in self.links]


TableSpec = SourceSpec | FlowSpec | DimensionSpec | FactSpec


@dataclass(frozen=True)
class WarehouseSpec:
    """The tables of a warehouse in dependency order, with upstream tables first."""

    name: str
    tables: tuple[TableSpec, ...]

    def __post_init__(self) -> None:
        names = self.names()
        for index, spec in enumerate(self.tables):
            if spec.target in names[:index]:
                raise ValueError(f"{spec.target} is listed twice")
            if forward_refs := set(spec.inputs) & set(names[index:]):
                raise ValueError(
                    f"{spec.target} must be listed after {', '.join(sorted(forward_refs))}"
                )
            if isinstance(spec, FlowSpec | FactSpec) and self._is_updated(spec.source):
                raise ValueError(
                    f"{spec.target} cannot stream {spec.source}, whose rows change"
                )

    def names(self, layer: str | None = None) -> list[str]:
        return [spec.target for spec in self.tables if layer in (None, spec.layer)]

    def table(self, name: str) -> TableSpec:
        for spec in self.tables:
            if spec.target == name:
                return spec
        raise ValueError(
            f"unknown table {name!r}; choose from {', '.join(self.names())}"
        )

    def source(self, name: str) -> SourceSpec:
        sources = {
            spec.name: spec for spec in self.tables if isinstance(spec, SourceSpec)
        }
        if name not in sources:
            raise ValueError(
                f"unknown source {name!r}; choose from {', '.join(sources)}"
            )
        return sources[name]

    def _is_updated(self, name: str) -> bool:
        """Return whether the table is loaded by merge. Tables without keys are append-only."""
        return any(
            spec.target == name and getattr(spec, "keys", ()) for spec in self.tables
        )
