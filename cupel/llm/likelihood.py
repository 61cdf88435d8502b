"""Masked pseudo-likelihood scoring of how closely each document resembles the rest of a corpus.

Each word is masked in turn and predicted from its left and right context, and the resulting
log-probabilities are summed (Salazar et al., "Masked Language Model Scoring", 2020). Garbled or
shuffled text gets a far higher perplexity than prose, and repetitive text a far lower one.

A full-vocabulary softmax would be too slow at corpus scale, so the network predicts a word's
frequency class, and corpus counts give its probability within that class. The most frequent words
each have their own class. Tasks hold common-word counts in memory and all other counts are joined
from a table, so every word has its own count regardless of vocabulary size. Each task trains on
its own partition, and the weights are averaged between passes.

As context, the most frequent words each have a dedicated embedding. Every other word adds three
embeddings, selected by its hash, to its class embedding (Svenstrup et al., "Hash Embeddings",
2017). These tables grow with the square root of the vocabulary size, so few words collide in two
tables and almost none in all three.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log,
    log2,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm.batches import Batches, buffer_arrays, split_batches
from cupel.llm.census import tree_sum_partitions
from cupel.llm.documents import KEY_COLUMNS, annotate, select_keyed_texts, sanitize_text
from cupel.llm.window_network import WindowNetwork
from cupel.llm.words import Words, split_exact_words
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize, temporary_tables

_SCORE_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*KEY_COLUMNS, "n_tokens"], pa.int64()),
        "base": pa.float64(),
        "rare_words": pa.list_(pa.int64()),
    }
)

_TRAIN_BATCH_SIZE = 512
_SCORE_BATCH_SIZE = 2048
_HASHED_PAIRS_PER_WORD = 64
# Weight updates are summed as fixed-point integers, so the result is independent of their order.
_FIXED_POINT_SCALE = 1 << 16


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    common_words: int = (
        250_000  # max in-memory vocabulary; all other words form the last class
    )
    embedded_words: int = (
        4096  # rarer context words use their class plus three hashed symbols
    )
    classes: int = 64
    reach: int = 2  # words of context on each side
    embedding: int = 16
    hidden: int = 32
    masked_share: float = (
        0.15  # fraction of each document's words masked for training per epoch
    )
    epochs: int = 1
    passes_per_epoch: int = (
        3  # each pass trains on a subset of documents, then averages weights
    )
    rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Predictor:
    """Per-task model state. Lookup arrays have one entry per common word, then one for the rest."""

    words: np.ndarray = field(repr=False)  # word hashes, most frequent first
    symbols: np.ndarray = field(repr=False)
    classes: np.ndarray = field(repr=False)
    log_shares: np.ndarray = field(
        repr=False
    )  # log P(word | class); last entry assumes count 1
    network: WindowNetwork
    weights: np.ndarray = field(repr=False)
    hashed: (
        int  # the network's last symbols are three hash embedding tables of this size
    )

    def context_symbols(self, hashes: np.ndarray, vocab_ids: np.ndarray) -> np.ndarray:
        """Return four symbols per word, all identical if the word has a dedicated embedding."""
        base_symbols = self.symbols[vocab_ids][:, None]
        hash_parts = (np.c_[hashes >> 42, hashes >> 21, hashes] & 0x1FFFFF).astype(
            np.intp
        )
        hashed_symbols = (
            self.network.symbols
            - self.hashed * np.array([3, 2, 1])
            + hash_parts % self.hashed
        )
        return np.c_[
            base_symbols,
            np.where(base_symbols > self.network.classes, base_symbols, hashed_symbols),
        ]


class MaskedModel(NamedTuple):
    """A fitted model: a fixed-size predictor and a stored table that grows with the corpus."""

    predictor: Predictor
    rare_words: (
        DataFrame  # ``word`` and ``count`` for each rare word seen more than once
    )


def fit_masked_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Build the vocabulary and train the network on all documents.

    Case and punctuation are preserved. Null and empty texts contribute nothing, and duplicate rows
    are counted each time. A corpus with no words produces a model with an empty vocabulary. Weights
    are deterministic for a given seed as long as input partitioning and ordering are the same.
    """
    pass_bucket = pmod(
        xxhash64("doc_id", lit(training.seed)), training.passes_per_epoch
    )
    texts = docs.select(
        pass_bucket.alias("part"), sanitize_text(col("text")).alias("text")
    )
    words, counts, vocab_size, rare_words = _build_vocabulary(
        texts, training.common_words
    )
    model = _init_predictor(words, counts, vocab_size, training)
    for pass_no in range(training.epochs * training.passes_per_epoch):
        pass_texts = texts.where(col("part") == pass_no % training.passes_per_epoch)
        train = partial(_train_partition, model, training, pass_no)
        sums = tree_sum_partitions(pass_texts, train, len(model.weights) + 1)
        mean_update = sums[:-1] / (_FIXED_POINT_SCALE * max(sums[-1], 1))
        model = replace(model, weights=model.weights + mean_update.astype(np.float32))
    return MaskedModel(model, rare_words)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, the total ``log_likelihood`` and the per-token ``perplexity``.

    Texts are scored in full, without truncation, and unseen words are treated as seen once. The
    only word data shuffled is the hashes of rare words, to join them with their counts.

    A text that is null or has no words gets 0 tokens, a log-likelihood of 0 and a null perplexity.
    Identical texts get equal scores, up to rounding. Empty input returns no rows. See
    :mod:`cupel.llm.documents` for duplicate rows, null ids and column name collisions.
    """
    score = partial(_score_batches, model.predictor)
    with temporary_tables() as store:
        scores = select_keyed_texts(docs).mapInArrow(
            score, from_arrow_schema(_SCORE_SCHEMA)
        )
        scores = store(scores.dropDuplicates(KEY_COLUMNS))
        # Tasks score rare words as if seen once. Add log(n) for a word that was seen n times.
        rare_tokens = scores.select(*KEY_COLUMNS, explode("rare_words").alias("word"))
        with_counts = lookup_join(rare_tokens, model.rare_words, ["word"], "inner")
        corrections = with_counts.groupBy(*KEY_COLUMNS).agg(
            F.sum(log("count")).alias("gain")
        )
        corrected = scores.join(corrections, KEY_COLUMNS, "left").withColumn(
            "total", expr("base + nvl(gain, 0)")
        )
        doc_scores = materialize(corrected.select(*KEY_COLUMNS, "n_tokens", "total"))
    output_exprs = {
        "n_tokens": "n_tokens",
        "log_likelihood": "total",
        "perplexity": "exp(-try_divide(total, n_tokens))",
    }
    return annotate(docs, doc_scores, output_exprs)


def _build_vocabulary(
    texts: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray, int, DataFrame]:
    """Return the common words, their counts, the vocabulary size and the rare-word table.

    The counts end with the total for all other words. The frequency cutoff is chosen from a
    histogram of at most 1,024 rows, so no more than ``max_words`` words are collected to the
    driver. Words in the same histogram bucket are either all common or all rare.
    """
    with temporary_tables() as store:
        counts = texts.mapInArrow(_count_words, "word long, count long").groupBy("word")
        counts = store(counts.agg(F.sum("count").alias("count")))
        counts = counts.withColumn("band", floor(16 * log2("count")))
        histogram = counts.groupBy("band").agg(count("*"), F.sum("count")).collect()
        bands, n_distinct, n_tokens = (
            np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
        )
        is_common = col("band").isin(bands[np.cumsum(n_distinct) <= max_words].tolist())
        common = counts.where(is_common).toArrow()
        rare = materialize(
            counts.where(~is_common).where("count > 1").select("word", "count")
        )
    common = common.sort_by([("count", "descending"), ("word", "ascending")])
    words = common["word"].to_numpy().view(np.uint64)
    counts = common["count"].to_numpy()
    return (
        words,
        np.r_[counts, n_tokens.sum() - counts.sum()],
        int(n_distinct.sum()),
        rare,
    )


def _count_words(batches: Batches) -> Batches:
    hashes = (
        split_exact_words(batch["text"]).hashes for batch in split_batches(batches)
    )
    for chunk in buffer_arrays(hashes, 1 << 22):
        words, counts = np.unique(chunk.view(np.int64), return_counts=True)
        yield pa.record_batch({"word": words, "count": counts})


def _init_predictor(
    words: np.ndarray, counts: np.ndarray, vocab_size: int, training: TrainingConfig
) -> Predictor:
    """Initialize a predictor that uses unigram frequencies only."""
    # Add a pseudocount of 1 to the rare-word total to account for unseen words.
    counts, classes = np.r_[counts[:-1], counts[-1] + 1], np.zeros(len(counts), np.intp)
    cum_counts = np.r_[0, np.cumsum(counts[:-1])]
    start = 0
    for remaining_classes in range(training.classes - 1, 0, -1):
        # Give each class an equal share of the remaining tokens, and at least one word.
        start = np.searchsorted(
            cum_counts,
            cum_counts[start]
            + (cum_counts[-1] - cum_counts[start]) / remaining_classes,
        )
        classes[start:] += 1

    class_counts = np.bincount(classes, counts, training.classes)
    log_shares = np.log(np.r_[counts[:-1], 1] / class_counts[classes])
    # Symbol 0 pads text boundaries, followed by the classes, embedded words and hashed symbols.
    n_embedded = min(training.embedded_words, len(words))
    symbols = 1 + np.r_[training.classes + np.arange(n_embedded), classes[n_embedded:]]
    hash_table_size = math.isqrt(_HASHED_PAIRS_PER_WORD * (vocab_size - n_embedded)) + 1
    network = WindowNetwork(
        symbols=1 + training.classes + n_embedded + 3 * hash_table_size,
        context=2 * training.reach,
        embedding=training.embedding,
        hidden=training.hidden,
        classes=training.classes,
    )
    weights = network.initial_weights(class_counts / class_counts.sum(), training.seed)
    return Predictor(
        words, symbols, classes, log_shares, network, weights, hash_table_size
    )


def _iter_context_batches(
    model: Predictor,
    words: Words,
    vocab_ids: np.ndarray,
    positions: np.ndarray,
    batch_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of context windows and target classes for the words at ``positions``."""
    radius = model.network.context // 2
    context_offsets = np.r_[-radius:0, 1 : radius + 1]
    padded_positions = np.arange(len(vocab_ids)) + radius * (words.text_no + 1)
    symbols = np.zeros((len(vocab_ids) + radius * len(words.bounds), 4), np.intp)
    symbols[padded_positions] = model.context_symbols(words.hashes, vocab_ids)
    for start in range(0, len(positions), batch_size):
        batch_positions = positions[start : start + batch_size]
        yield symbols[
            padded_positions[batch_positions, None] + context_offsets
        ], model.classes[vocab_ids[batch_positions]]


def _train_partition(
    model: Predictor, training: TrainingConfig, pass_no: int, batches: Batches
) -> np.ndarray:
    """Return a partition's fixed-point weight update times its example count, then that count."""
    vocab_index = pd.Index(model.words)
    rng = np.random.default_rng([training.seed, pass_no])

    def iter_examples() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in split_batches(batches):
            words = split_exact_words(batch["text"])
            vocab_ids = vocab_index.get_indexer(words.hashes)
            masked_positions = np.flatnonzero(
                rng.random(len(vocab_ids)) < training.masked_share
            )
            yield from _iter_context_batches(
                model,
                words,
                vocab_ids,
                rng.permutation(masked_positions),
                _TRAIN_BATCH_SIZE,
            )

    learning_rate = training.rate / (1 + pass_no) ** 0.5
    weights, n_examples = model.network.trained(
        model.weights, iter_examples(), learning_rate
    )
    return np.r_[
        np.rint((weights - model.weights) * _FIXED_POINT_SCALE).astype(np.int64)
        * n_examples,
        n_examples,
    ]


def _score_batches(model: Predictor, batches: Batches) -> Batches:
    vocab_index = pd.Index(model.words)
    for batch in split_batches(batches):
        words = split_exact_words(batch["text"])
        vocab_ids = vocab_index.get_indexer(words.hashes)
        context_batches = _iter_context_batches(
            model, words, vocab_ids, np.arange(len(vocab_ids)), _SCORE_BATCH_SIZE
        )
        class_log_probs = [
            model.network.log_probabilities(model.weights, *minibatch)
            for minibatch in context_batches
        ]
        word_log_probs = (
            np.concatenate([np.empty(0), *class_log_probs])
            + model.log_shares[vocab_ids]
        )
        base_scores = np.bincount(words.text_no, word_log_probs, len(batch))
        rare_positions = np.flatnonzero(vocab_ids < 0)
        rare_offsets = np.searchsorted(rare_positions, words.bounds)
        rare_words = pa.ListArray.from_arrays(
            rare_offsets, words.hashes[rare_positions].view(np.int64)
        )
        keys = batch.select(KEY_COLUMNS).columns
        yield pa.record_batch(
            [*keys, np.diff(words.bounds), base_scores, rare_words], _SCORE_SCHEMA
        )
