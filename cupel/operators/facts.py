"""Fact table operators: new record detection, surrogate key lookups and corrections."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cupel.functions.columns import count_true, is_distinct_from, quoted
from cupel.operators.joins import (
    lookup_join,
    get_count_and_range_filter,
    split_by_duplicate_keys,
    union_by_name,
)
from cupel.operators.periods import lookup_version_as_of
from cupel.operators.skew import find_keys_to_salt, salted_lookup_join
from cupel.settings import MAX_BROADCAST_KEYS
from cupel.specs import FactSpec, Link


def filter_new_records(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose keys are not yet in the target.

    The target is usually far larger, so the source's row count and key range are computed first.
    Numeric IDs tend to increase over time, so a range filter lets Parquet skip most of the target.
    If the source is small, its keys are broadcast to avoid shuffling either side.
    """
    source_count, range_filter = get_count_and_range_filter(source_df, keys[0])
    candidates_df = target_df.where(range_filter).select(*keys)
    if source_count > MAX_BROADCAST_KEYS.value(source_df.sparkSession):
        return source_df.join(candidates_df, list(keys), "anti").select(
            *source_df.columns
        )
    existing_keys_df = lookup_join(
        candidates_df, broadcast(source_df.select(*keys)), keys, "semi"
    ).distinct()
    return lookup_join(source_df, broadcast(existing_keys_df), keys, "anti")


def get_active_keys(dim_df: DataFrame, link: Link) -> DataFrame:
    """Count ``active_versions`` per business key, with the surrogate key if the count is 1."""
    return (
        dim_df.where("is_active")
        .groupBy(link.business_key)
        .agg(
            expr("if(count(*) = 1, max(surrogate_key), NULL) AS surrogate_key"),
            expr("count(*) AS active_versions"),
        )
    )


def missing_key_condition(links: Sequence[Link]) -> str:
    """Build a SQL predicate matching fact rows with at least one null surrogate key."""
    return (
        " OR ".join(f"{quoted(link.key_column)} IS NULL" for link in links) or "false"
    )


def fill_surrogate_keys(
    facts_df: DataFrame,
    active_keys: Mapping[Link, DataFrame],
    hot_keys: Mapping[Link, Column | None] | None = None,
    num_tasks: int | None = None,
) -> DataFrame:
    """Fill null or missing surrogate key columns from each link's :func:`get_active_keys` result.

    Existing keys are never overwritten. ``keys_filled`` counts the keys filled by this call.
    ``hot_keys`` specifies which business keys to salt for some links, and ``num_tasks`` sets the
    parallelism of those links' joins.
    """
    existing_cols = facts_df.columns
    hot_keys = hot_keys or {}
    null_keys = {link.key_column: lit(None).cast("string") for link in active_keys}
    facts_df = facts_df.withColumns(
        {name: null for name, null in null_keys.items() if name not in existing_cols}
    )
    lookup_cols = {
        link.key_column: f"_offered_{link.key_column}" for link in active_keys
    }
    for link, active_df in active_keys.items():
        lookup_col = col("surrogate_key").alias(lookup_cols[link.key_column])
        lookup_df = active_df.select(link.business_key, lookup_col)
        join_tasks = num_tasks if link in hot_keys else None
        facts_df = salted_lookup_join(
            facts_df, lookup_df, [link.business_key], hot_keys.get(link), join_tasks
        )
    filled_count = count_true(
        [
            isnull(key_col) & isnotnull(lookup_col)
            for key_col, lookup_col in lookup_cols.items()
        ]
    )
    updated_keys = {
        key_col: coalesce(key_col, lookup_col)
        for key_col, lookup_col in lookup_cols.items()
    }
    return facts_df.withColumns({**updated_keys, "keys_filled": filled_count}).drop(
        *lookup_cols.values()
    )


def resolve_keys_as_of(
    facts_df: DataFrame, dimensions: Mapping[Link, DataFrame], timestamp_col: str
) -> DataFrame:
    """Resolve each surrogate key as of ``timestamp_col``; ``keys_moved`` counts the changes."""
    lookup_cols = {link.key_column: f"_as_of_{link.key_column}" for link in dimensions}
    input_df = facts_df
    for link, dim_df in dimensions.items():
        is_hot_key = find_keys_to_salt(input_df, dim_df, [link.business_key])
        facts_df = lookup_version_as_of(
            facts_df,
            dim_df,
            link.business_key,
            timestamp_col,
            lookup_cols[link.key_column],
            is_hot_key,
        )
    changed_count = count_true(
        [
            is_distinct_from(key_col, lookup_col)
            for key_col, lookup_col in lookup_cols.items()
        ]
    )
    updated_keys = {
        key_col: col(lookup_col) for key_col, lookup_col in lookup_cols.items()
    }
    return facts_df.withColumns({**updated_keys, "keys_moved": changed_count}).drop(
        *lookup_cols.values()
    )


def join_dimension(
    facts_df: DataFrame,
    dim_df: DataFrame,
    link: Link,
    *select_exprs: str,
    how: str = "left",
) -> DataFrame:
    """Join a dimension on its surrogate key and add ``select_exprs``, including inactive versions.

    Intended for pre-aggregated facts without hot keys. Use :func:`join_dimensions` for row-level
    facts.
    """
    lookup_df = dim_df.selectExpr(
        f"surrogate_key AS {quoted(link.key_column)}", *select_exprs
    )
    return lookup_join(facts_df, lookup_df, [link.key_column], how)


def join_dimensions(
    facts_df: DataFrame,
    dimensions: Mapping[Link, DataFrame],
    exprs_by_link: Mapping[Link, Sequence[str]],
    how: str = "left",
) -> DataFrame:
    """Like :func:`join_dimension` for several links, salting hot and null keys in shuffle joins."""
    joined_df = facts_df
    for link, select_exprs in exprs_by_link.items():
        lookup_df = dimensions[link].selectExpr(
            f"surrogate_key AS {quoted(link.key_column)}", *select_exprs
        )
        is_hot_key = find_keys_to_salt(facts_df, lookup_df, [link.key_column])
        joined_df = salted_lookup_join(
            joined_df, lookup_df, [link.key_column], is_hot_key, how=how
        )
    return joined_df


def apply_key_maps(
    facts_df: DataFrame, key_maps: Mapping[Link, DataFrame]
) -> DataFrame:
    """Remap each ``surrogate_key`` to its ``kept_key``; ``keys_moved`` counts the changes."""
    lookup_cols = {link.key_column: f"_kept_{link.key_column}" for link in key_maps}
    remapped_keys = {
        link: key_map_df.where("surrogate_key != kept_key")
        for link, key_map_df in key_maps.items()
    }
    exprs_by_link = {
        link: [f"kept_key AS {quoted(lookup_cols[link.key_column])}"]
        for link in key_maps
    }
    facts_df = join_dimensions(facts_df, remapped_keys, exprs_by_link)
    changed_count = count_true(
        [isnotnull(lookup_col) for lookup_col in lookup_cols.values()]
    )
    updated_keys = {
        key_col: coalesce(lookup_col, key_col)
        for key_col, lookup_col in lookup_cols.items()
    }
    return facts_df.withColumns({**updated_keys, "keys_moved": changed_count}).drop(
        *lookup_cols.values()
    )


def compute_fact_rollback(
    facts_df: DataFrame,
    timestamp_col: str,
    rollback_time: Column,
    dimensions: Mapping[Link, DataFrame],
) -> DataFrame:
    """Roll facts back to ``rollback_time``, tagging each with an ``effect`` (null if unchanged).

    Rows loaded after that time are marked 'removed'. Other rows are 'unlinked' from any dimension
    versions that started after it, and ``keys_cleared`` counts the keys set to null.
    """
    flag_cols = {link.key_column: f"_undone_{link.key_column}" for link in dimensions}
    later_versions = {
        link: dim_df.where(col("start_date") > rollback_time)
        for link, dim_df in dimensions.items()
    }
    flag_exprs = {
        link: [f"true AS {quoted(flag_cols[link.key_column])}"] for link in dimensions
    }
    facts_df = join_dimensions(facts_df, later_versions, flag_exprs)
    is_removed = col(timestamp_col) > rollback_time
    cleared_count = when(is_removed, 0).otherwise(
        count_true([col(flag) for flag in flag_cols.values()])
    )
    updated_keys = {
        key_col: when(isnull(flag), col(key_col)) for key_col, flag in flag_cols.items()
    }
    effect = when(is_removed, "removed").when(cleared_count > 0, "unlinked")
    result_df = facts_df.withColumns(
        {**updated_keys, "effect": effect, "keys_cleared": cleared_count}
    )
    return result_df.drop(*flag_cols.values())


def compute_fact_upserts(
    target_df: DataFrame, source_df: DataFrame, spec: FactSpec
) -> DataFrame:
    """Return the latest record and its merge ``effect`` for each key that needs to be written.

    A key is skipped if it has exactly one target row and that row ranks first. Rows are ranked by
    latest timestamp, then target over source, then highest values. The effect is 'kept' if a target
    row ranks first, 'inserted' for a new key, 'resent' if the selected row repeats the values of a
    target row, and 'corrected' otherwise. Surrogate keys are preserved if their business key is
    unchanged; the rest are left null for the next key lookup.
    """
    value_cols = [
        name for name in source_df.columns if name not in (*spec.keys, spec.stamp)
    ]
    candidates_df = union_by_name(
        target_df.withColumn("_stored", lit(True)),
        source_df.withColumn("_stored", lit(False)),
    )
    unique_df, duplicates_df = split_by_duplicate_keys(candidates_df, spec.keys)
    deduplicated_df = _deduplicate_candidates(duplicates_df, value_cols, spec)
    inserts_df = unique_df.where("NOT _stored").withColumn("effect", lit("inserted"))
    return union_by_name(deduplicated_df, inserts_df.select(*deduplicated_df.columns))


def _deduplicate_candidates(
    candidates_df: DataFrame, value_cols: Sequence[str], spec: FactSpec
) -> DataFrame:
    """Deduplicate by key and values, then by key, to avoid sending all a key's rows to one task."""
    is_stored = col("_stored")
    timestamp = col(spec.stamp)
    row_struct = struct(timestamp, *value_cols, *spec.key_columns)
    variants_df = candidates_df.groupBy(*spec.keys, *value_cols).agg(
        F.max(struct(timestamp, is_stored)).alias("_rank"),
        F.max(when(is_stored, row_struct)).alias("_held"),
        count_if(is_stored).alias("_copies"),
    )
    latest_df = variants_df.groupBy(*spec.keys).agg(
        F.max(struct("_rank", *value_cols, isnotnull("_held").alias("_known"))).alias(
            "_winner"
        ),
        F.max("_held").alias("_held"),
        F.sum("_copies").alias("_copies"),
    )
    latest = col("_winner")
    existing = col("_held")
    effect = (
        when(latest["_rank"]["_stored"], "kept")
        .when(existing.isNull(), "inserted")
        .when(latest["_known"], "resent")
        .otherwise("corrected")
    )
    preserved_keys = [
        when(
            latest[link.business_key] == existing[link.business_key],
            existing[link.key_column],
        ).alias(link.key_column)
        for link in spec.links
    ]
    return latest_df.where("_copies > 1 OR NOT _winner._rank._stored").select(
        *spec.keys,
        *[latest[name].alias(name) for name in value_cols],
        latest["_rank"][spec.stamp].alias(spec.stamp),
        *preserved_keys,
        effect.alias("effect"),
    )
