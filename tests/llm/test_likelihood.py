import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm.likelihood import TrainingConfig, fit_masked_model, score_documents
from cupel.llm.window_network import WindowNetwork
from cupel.llm.words import split_exact_words
from tests.llm.corpus import collect_sorted_by_id, create_documents_df, words_of


def generate_sequential_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate synthetic words whose IDs increase by one or two at each step, modulo 30."""
    word_ids = (
        np.cumsum([rng.randrange(30), *rng.choices([1, 2], k=num_words - 1)]) % 30
    )
    return [f"w{word_id}" for word_id in word_ids]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs_df = create_documents_df(
        spark,
        [
            " ".join([*generate_sequential_words(rng, 400), f"rare{n}"])
            for n in range(600)
        ],
    )
    return fit_masked_model(docs_df, TrainingConfig(common_words=100, epochs=2))


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    rng = random.Random(2)
    held_out = [generate_sequential_words(rng, 100) for _ in range(20)]
    shuffled = [rng.sample(words, len(words)) for words in held_out]
    docs_df = create_documents_df(
        spark, [" ".join(words) for words in held_out + shuffled]
    )
    perplexities = collect_sorted_by_id(score_documents(docs_df, model), "perplexity")
    # A unigram baseline would have a perplexity of 30.
    assert max(perplexities[:20]) < 5 and min(perplexities[20:]) > 30


def test_log_likelihood_sums_individually_masked_word_log_probabilities(spark, model):
    texts = ["W1, w2 unseen w5 w6 w8!", "w3", " \n", None]
    predictor = model.predictor
    vocab, expected = predictor.words.tolist(), []
    for text in texts:
        hashes = split_exact_words(pa.array([text or ""])).hashes.tolist()
        word_ids = [
            vocab.index(word_hash) if word_hash in vocab else -1 for word_hash in hashes
        ]
        symbols = predictor.context_symbols(np.array(hashes, np.uint64), word_ids)
        padded_symbols = np.pad(symbols, [(2, 2), (0, 0)]).tolist()
        total = 0
        for n, word_id in enumerate(word_ids):
            context = np.array(
                [padded_symbols[n : n + 2] + padded_symbols[n + 3 : n + 5]]
            )
            target_class = predictor.classes[[word_id]]
            (log_prob,) = predictor.network.log_probabilities(
                predictor.weights, context, target_class
            )
            total += log_prob + predictor.log_shares[word_id]
        expected.append((len(word_ids), pytest.approx(total, rel=1e-4)))
    scored_df = score_documents(create_documents_df(spark, texts), model)
    assert collect_sorted_by_id(scored_df, "n_tokens", "log_likelihood") == expected
    assert collect_sorted_by_id(scored_df, "perplexity")[2:] == [None, None]


def test_word_probabilities_sum_to_one(model):
    predictor = model.predictor
    assert len(predictor.words) == 30
    contexts = np.tile(predictor.symbols[:4], (31, 1))
    class_log_probs = predictor.network.log_probabilities(
        predictor.weights, contexts, predictor.classes
    )
    probs = np.exp(class_log_probs + predictor.log_shares)
    # The last (out-of-vocabulary) entry applies to each of the 600 rare words plus one unseen word.
    assert probs[:-1].sum() + 601 * probs[-1] == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("common_words", [0, 5, 1000])
def test_untrained_model_matches_unigram_scores_for_any_common_vocab_size(
    spark, either_plan, common_words
):
    texts = [" ".join(f"w{word_id}" for word_id in range(1, n + 1)) for n in range(41)]
    counts = Counter(word for text in texts for word in words_of(text))
    config = TrainingConfig(common_words=common_words, epochs=0)
    unigram_model = fit_masked_model(create_documents_df(spark, texts), config)

    eval_texts = [*counts, "unseen", "w1 w30 unseen w30 w40", None]
    scores = collect_sorted_by_id(
        score_documents(create_documents_df(spark, eval_texts), unigram_model),
        "log_likelihood",
    )
    counts_per_text = [
        np.array([counts.get(word, 1) for word in words_of(text)])
        for text in eval_texts
    ]
    expected = [
        np.log(word_counts / (counts.total() + 1)).sum()
        for word_counts in counts_per_text
    ]
    assert scores == pytest.approx(expected, rel=1e-5)
    assert np.exp(scores[:41]).sum() == pytest.approx(1, rel=1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    network = WindowNetwork(symbols=5, context=2, embedding=3, hidden=4, classes=3)
    weights = rng.normal(size=len(network.initial_weights(np.ones(3) / 3, 0)))
    batch = rng.integers(0, 5, (6, 2)), rng.integers(0, 3, 6)

    def compute_loss(perturbation: np.ndarray) -> float:
        return -network.log_probabilities(weights + perturbation, *batch).mean()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, *batch) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize("common_words", [2, 100])
def test_distinguishes_same_class_context_words_without_dedicated_embeddings(
    spark, common_words
):
    # In this synthetic language, even word IDs are surrounded by "aye" and odd ones by "no".
    def build_text(word_ids: list[int], shift: int) -> str:
        return " ".join(
            "{0} w{1} {0}".format(["aye", "no"][(n + shift) % 2], n) for n in word_ids
        )

    rng = random.Random(4)
    corpus = [build_text([rng.randrange(20)], 0) for _ in range(6000)]
    config = TrainingConfig(
        common_words, embedded_words=0, reach=1, masked_share=1, epochs=2
    )
    fitted_model = fit_masked_model(
        create_documents_df(spark, corpus), replace(config, classes=5)
    )
    eval_df = create_documents_df(
        spark, [build_text([n], shift) for shift in (0, 1) for n in range(20)]
    )
    correct_scores, swapped_scores = np.reshape(
        collect_sorted_by_id(score_documents(eval_df, fitted_model), "log_likelihood"),
        (2, -1),
    )
    assert (correct_scores > swapped_scores + 1).all()
