"""Named data quality rules. A rule is a SQL condition; a row fails if it is false or null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from cupel.functions.columns import matching_condition_names

Rules = Mapping[str, str]


def not_null_rules(*columns: str) -> dict[str, str]:
    """Build a not-null rule for each column, named after that column."""
    return {column: f"{column} IS NOT NULL" for column in columns}


def passes_all_rules(rules: Rules) -> Column:
    """Return a predicate for rows that pass every rule. Null counts as failing, as in a filter."""
    return expr(
        " AND ".join(f"({condition})" for condition in rules.values()) or "true"
    )


def rule_violation_flags(rules: Rules) -> dict[str, Column]:
    """Return a non-null boolean column per rule that is true when a row violates it."""
    return {
        name: expr(f"({condition}) IS NOT TRUE") for name, condition in rules.items()
    }


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    return df.where(passes_all_rules(rules))


def get_rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows :func:`filter_valid_rows` drops, listing failed rules in ``broken_rules``."""
    failed_rules = array_join(
        matching_condition_names(rule_violation_flags(rules)), ","
    )
    return df.where(_fails_any_rule(rules)).withColumn("broken_rules", failed_rules)


def rule_count_aggregates(rules: Rules) -> list[Column]:
    """Build the ``rows_read``, ``rows_dropped`` and per-rule ``failed_<name>`` aggregates."""
    return [
        count("*").alias("rows_read"),
        count_if(_fails_any_rule(rules)).alias("rows_dropped"),
        *[
            count_if(violated).alias(f"failed_{name}")
            for name, violated in rule_violation_flags(rules).items()
        ],
    ]


def summarize_rule_results(
    df: DataFrame, rules: Rules, group_by: Sequence[str]
) -> DataFrame:
    """Count ``passed`` and ``failed`` rows per group and rule, and ``rows_dropped`` per group."""
    failure_counts = map_from_arrays(
        lit(list(rules)),
        array(
            *[count_if(violated) for violated in rule_violation_flags(rules).values()]
        ),
    )
    per_group = df.groupBy(*group_by).agg(
        count("*").alias("rows_read"),
        count_if(_fails_any_rule(rules)).alias("rows_dropped"),
        failure_counts.alias("failures"),
    )
    per_rule = per_group.select("*", explode("failures").alias("rule_name", "failed"))
    passed = expr("rows_read - failed AS passed")
    return per_rule.select("rule_name", *group_by, passed, "failed", "rows_dropped")


def _fails_any_rule(rules: Rules) -> Column:
    return ~passes_all_rules(rules).eqNullSafe(True)
