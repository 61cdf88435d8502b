"""Language identification from a document's text, its declared language and its host.

Long texts can be classified from content alone, while short ones need context. By Bayes' rule::

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The text model is naive Bayes over byte trigrams, fitted on labelled documents. The other two terms
are estimated from the input corpus by summing the text model's probabilities per declared language
and per host. Hosts with few pages back off to their domain, domains to their suffix, and suffixes
to the corpus. Unreliable declarations, such as a template that always declares English, are
therefore down-weighted.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

from cupel.functions.columns import ColumnOrName, as_column
from cupel.llm.batches import Batches, split_batches
from cupel.llm.census import tree_sum_partitions
from cupel.llm.documents import KEY_COLUMNS, annotate, select_keyed_texts, sanitize_text
from cupel.llm.words import concat_text_bytes
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize, temporary_tables

_SLOT_BITS = 16
# Limits memory use: every task holds one count per language and hash slot.
_MAX_LANGUAGES = 256

# The last label of a host, or the last two for country-code second-level domains (co.uk).
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)$"
_HOST_LEVELS = ("suffix", "domain", "host")

# HTML comments and elements whose content is excluded from the extracted text.
_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
)
_MARKUP_PATTERN = r"<[^<>]*+>|&#?\w++;"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class TextModel:
    """Per-language log-probabilities of each byte trigram hash slot."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray = field(repr=False)


def fit_text_model(docs: DataFrame, label: ColumnOrName = "lang") -> TextModel:
    """Fit the trigram model on the full text of every document with a non-null ``label``."""
    labelled = docs.select(as_column(label).cast("string"), sanitize_text(col("text")))
    labelled = labelled.toDF("label", "text").where("label IS NOT NULL")
    distinct_labels = labelled.select("label").distinct().take(_MAX_LANGUAGES + 1)
    if len(distinct_labels) > _MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {_MAX_LANGUAGES} languages")
    languages = tuple(sorted(name for (name,) in distinct_labels))
    counts = tree_sum_partitions(
        labelled, partial(_count_trigrams, languages), len(languages) << _SLOT_BITS
    )
    counts = counts.reshape(len(languages), 1 << _SLOT_BITS)
    counts[:, 0] = 0
    # Every language reserves equal probability mass for unseen trigrams, whatever its sample size.
    probabilities = 0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(probabilities + 0.01 / counts.shape[1]).astype(
        np.float32
    )
    log_probabilities[:, 0] = 0
    return TextModel(languages, log_probabilities)


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    *,
    host: ColumnOrName = "host",
    declared: ColumnOrName = "declared",
    smoothing: float = 10.0,
    trust: float = 0.8,
) -> DataFrame:
    """Add each document's most probable ``language`` and its ``probability``.

    Also adds ``text_language``, the prediction from the text alone. Each level of the host
    hierarchy uses its parent as a prior with the weight of ``smoothing`` documents. ``trust`` is
    the prior probability of accepting a ``declared`` language, which corpus evidence can override.
    Each document is excluded from its own priors.

    A text that is null or has no letters gets a null ``text_language`` and is classified from its
    context. Null hosts are treated as a single host, and null declarations are ignored. Ties go to
    the first language by name. A model with no languages produces nulls, and empty input returns no
    rows. See :mod:`cupel.llm.documents` for duplicate rows, null ids and column name collisions.
    """
    if smoothing <= 0 or not 0 <= trust < 1:
        raise ValueError(
            "smoothing must be positive, and trust at least 0 and less than 1"
        )
    output_types = {
        "language": "string",
        "probability": "double",
        "text_language": "string",
    }
    if not model.languages:
        return docs.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in output_types.items()}
        )
    host, declared = (
        lower(sanitize_text(as_column(column))) for column in (host, declared)
    )
    texts = select_keyed_texts(docs, host=host, declared=declared)
    score_schema = "id long, variant long, host string, declared string"
    score_schema += ", likelihood array<double>, belief array<double>"

    def sum_vectors(df: DataFrame, column: str, *keys: str) -> DataFrame:
        sums = [F.sum(col(column)[i]) for i in range(len(model.languages))]
        return df.groupBy(*keys).agg(
            array(*sums).alias(f"in_{keys[-1] if keys else 'corpus'}")
        )

    with temporary_tables() as store:
        scores = store(
            texts.mapInArrow(partial(_score_texts, model), score_schema).dropDuplicates(
                KEY_COLUMNS
            )
        )
        host_counts = store(
            sum_vectors(scores, "belief", "host").withColumns(
                _parse_host_levels(col("host"))
            )
        )
        (corpus_counts,) = sum_vectors(host_counts, "in_host").first()
        context = lookup_join(
            host_counts, sum_vectors(host_counts, "in_host", "domain"), ["domain"]
        )
        context = lookup_join(
            context, sum_vectors(host_counts, "in_host", "suffix"), ["suffix"]
        )
        enriched = lookup_join(scores, context.drop("suffix", "domain"), ["host"])
        enriched = lookup_join(
            enriched, sum_vectors(scores, "belief", "declared"), ["declared"]
        )

        overall = np.array([1.0 + (count or 0) for count in corpus_counts])
        apply_priors = partial(
            _combine_with_priors,
            model.languages,
            overall / overall.sum(),
            smoothing,
            trust,
        )
        output_schema = ", ".join(
            ["id long", "variant long", *map(" ".join, output_types.items())]
        )
        predictions = materialize(enriched.mapInArrow(apply_priors, output_schema))
    return annotate(
        docs, predictions, {name: name for name in output_types}, [host, declared]
    )


def parse_html_pages(pages: DataFrame) -> DataFrame:
    """Extract ``text`` and the ``declared`` language from ``html``, and ``host`` from ``url``.
    Missing values are null. Scripts, styles, navigation and footers are excluded from the text.
    """
    html = col("html").cast("string")
    url = lower(col("url").cast("string"))
    declarations = [
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    ]
    host = regexp_extract(
        url, r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return pages.withColumns(
        {
            "text": regexp_replace(
                regexp_replace(html, _NON_CONTENT_PATTERN, " "), _MARKUP_PATTERN, " "
            ),
            "declared": lower(coalesce(*declarations)),
            "host": nullif(host, lit("")),
        }
    )


def _parse_host_levels(host: Column) -> dict[str, Column]:
    """Extract the ``suffix`` and registered ``domain``. A host with no suffix is its own domain."""
    domain = regexp_extract(host, rf"(?:^|\.)([^.]+\.{_SUFFIX_PATTERN})", 1)
    return {
        "suffix": regexp_extract(domain, r"\.(.*)", 1),
        "domain": coalesce(nullif(domain, lit("")), host),
    }


def _trigram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte trigram's hash slot (0 if it has no letters) and each text's start index."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts))
    letters = (data * ((data > 127) | (data - ord("a") < 26))).astype(np.uint32)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    # Knuth's multiplicative hash.
    slots = trigrams * np.uint32(2654435761) >> (32 - _SLOT_BITS)
    return slots.astype(np.intp), np.r_[0, offsets[1:-1] - 2]


def _count_trigrams(languages: tuple[str, ...], batches: Batches) -> np.ndarray:
    counts = np.zeros(len(languages) << _SLOT_BITS, np.int64)
    for batch in split_batches(batches):
        slots, starts = _trigram_slots(batch["text"])
        language_ids = (
            pc.index_in(batch["label"], pa.array(languages)).to_numpy().astype(np.intp)
        )
        slots += np.repeat(
            language_ids << _SLOT_BITS, np.diff(starts, append=len(slots))
        )
        np.add.at(counts, slots, 1)
    return counts


def _score_texts(model: TextModel, batches: Batches) -> Batches:
    """Yield each text's per-language log-``likelihood`` and text-only posterior (``belief``)."""
    for batch in split_batches(batches):
        slots, starts = _trigram_slots(batch["text"])
        log_prob_tables = model.log_probabilities
        sums = [
            np.add.reduceat(table[slots], starts, dtype=float)
            for table in log_prob_tables
        ]
        # Trigrams overlap, and whole sentences may be quoted from elsewhere. If treated as
        # independent, a few dozen would outweigh any prior, so their weight grows only as sqrt(n).
        n_trigrams = np.add.reduceat(slots > 0, starts, dtype=np.int64)
        log_likelihood = (
            np.column_stack(sums) / np.sqrt(np.maximum(n_trigrams, 9))[:, None]
        )
        text_probs = _softmax(log_likelihood) * log_likelihood.any(
            axis=1, keepdims=True
        )
        columns = {name: batch[name] for name in (*KEY_COLUMNS, "host", "declared")}
        yield pa.record_batch(
            {**columns, "likelihood": list(log_likelihood), "belief": list(text_probs)}
        )


def _combine_with_priors(
    languages: Sequence[str],
    overall: np.ndarray,
    smoothing: float,
    trust: float,
    batches: Batches,
) -> Batches:
    labels = np.array(languages, object)

    def smooth_counts(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
        counts = np.maximum(counts, 0) + smoothing * prior
        return counts / counts.sum(axis=1, keepdims=True)

    for batch in batches:
        columns = (
            "likelihood",
            "belief",
            "in_declared",
            *[f"in_{level}" for level in _HOST_LEVELS],
        )
        log_likelihood, text_probs, declared_counts, *counts_by_level = (
            batch[name].flatten().to_numpy().reshape(len(batch), len(labels))
            for name in columns
        )
        # Subtract the child's counts at each level so that no document is counted twice.
        prior = overall
        for level_counts, child_counts in zip(
            counts_by_level, [*counts_by_level[1:], text_probs], strict=True
        ):
            prior = smooth_counts(level_counts - child_counts, prior)

        declared = np.array(batch["declared"].to_pylist(), object)[:, None]
        is_declared = declared == np.array([name.lower() for name in languages], object)
        declared_prior = (
            trust * is_declared
            + (1 - trust * is_declared.any(axis=1, keepdims=True)) * overall
        )
        declared_factor = np.where(
            declared == "",
            1.0,
            smooth_counts(declared_counts - text_probs, declared_prior) / overall,
        )

        posterior = _softmax(log_likelihood + np.log(prior * declared_factor))
        text_language = np.where(
            text_probs.any(axis=1), labels[log_likelihood.argmax(axis=1)], None
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in KEY_COLUMNS},
                "language": pa.array(labels[posterior.argmax(axis=1)], pa.string()),
                "probability": posterior.max(axis=1),
                "text_language": pa.array(text_language, pa.string()),
            }
        )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
