"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within a source, a prefix sum assigns each document an interval whose length is its expected number
of copies. All intervals are shifted by one random offset, and a document is emitted once per
integer in its interval. Unlike Bernoulli sampling, this gives each document its expected copies
rounded up or down, and meets each source's target almost exactly.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cupel.functions.columns import ColumnOrName, as_column
from cupel.llm.documents import KEY_COLUMNS, annotate, key_columns, word_count
from cupel.llm.spreading import with_exclusive_prefix_sum
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import temporary_tables

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so copy counts do not depend on the order of summation across tasks.
_WEIGHT_DECIMAL_TYPE = "decimal(18, 12)"


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = [col("source").asc_nulls_last()]
        ranked = with_exclusive_prefix_sum(
            sources.withColumn("one", lit(1)), [], order, "one", "rank"
        )
        weight_idx = (col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_idx]
        )

    return assign_weights


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    *,
    source: ColumnOrName = "source",
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mixture.

    A budget of ``total_share`` times the corpus word count is allocated to sources by weight. Each
    source is capped at ``max_epochs`` times its own word count, and any shortfall is redistributed
    to the others. Also returns the document's ``size`` in words, its source's ``source_size`` and
    ``target``, and the number of words sampled from the document (``taken``).

    Documents are sorted by size, with a seeded hash as tie-breaker, so a source misses its target
    by at most its longest document. The result depends on ``seed`` but not on the partitioning.
    Null sources are treated as one source. Null or empty text has size 0, and a source with no
    words or no weight is not sampled. Duplicate rows are all counted and get the same number of
    copies. See :mod:`cupel.llm.documents` for null ids and column name conflicts. Empty input
    returns no rows.
    """
    if total_share < 0 or not 0 < max_epochs < 10**6:
        raise ValueError(
            "total_share must not be negative, and max_epochs lie between 0 and 1e6"
        )
    source = as_column(source).cast("string")
    doc_sizes = docs.select(*key_columns([source]), source, word_count(col("text")))
    doc_sizes = doc_sizes.toDF(*KEY_COLUMNS, "source", "size").withColumn(
        "source_key", xxhash64("source")
    )

    with temporary_tables() as store:
        doc_counts = doc_sizes.groupBy(*doc_sizes.columns).count()
        distinct_docs = store(
            doc_counts.withColumn("words", expr("size * count")).drop("count")
        )
        source_sizes = distinct_docs.groupBy("source", "source_key").agg(
            F.sum("words").alias("source_size")
        )
        targets = _with_targets(store(weighting(source_sizes)), total_share, max_epochs)
        sampling_rates = targets.selectExpr(
            "source_key",
            "source_size",
            "target",
            f"CAST(nvl(try_divide(target, source_size), 0) AS {_WEIGHT_DECIMAL_TYPE}) AS expected",
        )
        with_rates = lookup_join(
            distinct_docs.drop("source"), sampling_rates, ["source_key"], "inner"
        )
        order = ["words", xxhash64(lit(seed), *KEY_COLUMNS)]
        with_prefix_sums = with_exclusive_prefix_sum(
            with_rates, ["source_key"], order, "expected", "before"
        )

    offset = (pmod(xxhash64(lit(seed), "source_key"), 10**12) / 10**12).cast(
        _WEIGHT_DECIMAL_TYPE
    )
    start = col("before").cast("decimal(32, 12)") + offset
    copies = (floor(start + col("expected")) - floor(start)).cast("int")
    output_columns = {
        name: name for name in ("size", "source_size", "target", "copies")
    }
    annotations = with_prefix_sums.withColumn("copies", copies).select(
        *KEY_COLUMNS, *output_columns
    )
    return annotate(
        docs, annotations, {**output_columns, "taken": "size * copies"}, [source]
    )


def materialize_mixture(plan: DataFrame) -> DataFrame:
    """Explode each :func:`plan_mixture` row into ``copies`` rows with a zero-based ``copy_no``."""
    sampled = plan.where("copies > 0").drop("copy_no")
    return sampled.withColumn("copy_no", explode(sequence(lit(0), col("copies") - 1)))


def _with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target``, raising words per unit weight until uncapped sources fill the budget."""
    weight = greatest("weight", lit(0.0))
    max_words = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_rate = (
            (total_share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_rate <= words_per_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, max_words)
            )
        words_per_weight = next_rate
