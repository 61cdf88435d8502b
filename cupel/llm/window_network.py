"""A small neural network that predicts a masked word's class from the surrounding context words."""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture: context word embeddings, one ReLU hidden layer and a softmax output.

    Weights are stored separately as one flat array, which is easy to serialize and average. A
    context word is either one symbol or several along an extra axis, whose embeddings are summed.
    """

    symbols: int
    context: int
    embedding: int
    hidden: int
    classes: int

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the class priors for any context."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        embeddings, w_hidden, _, _, class_bias = self._layers(weights)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        w_hidden[:] = rng.normal(0, math.sqrt(2 / len(w_hidden)), w_hidden.shape)
        class_bias[:, 0] = np.log(np.maximum(class_priors, 1e-12))
        return weights

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each label given the corresponding row of ``contexts``."""
        _, _, logits = self._forward(weights, contexts)
        label_logits = logits[labels, np.arange(len(labels))]
        return label_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss, in the same layout as ``weights``."""
        embeddings, w_hidden, _, w_output, _ = self._layers(weights)
        embedded, activations, logits = self._forward(weights, contexts)
        logit_grad = np.exp(logits, out=logits)
        logit_grad /= logit_grad.sum(axis=0) * len(labels)
        logit_grad[labels, np.arange(len(labels))] -= 1 / len(labels)
        hidden_grad = (logit_grad.T @ w_output) * (activations > 0)
        flat_indices = contexts.reshape(-1, 1) * self.embedding + np.arange(
            self.embedding
        )
        word_grad = (hidden_grad @ w_hidden.T).reshape(-1, self.embedding)
        symbol_grad = word_grad.repeat(len(flat_indices) // len(word_grad), axis=0)
        grads = (
            np.bincount(flat_indices.ravel(), symbol_grad.ravel(), embeddings.size),
            embedded.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            logit_grad @ activations,
            logit_grad.sum(axis=1),
        )
        return np.concatenate([grad.ravel() for grad in grads], dtype=weights.dtype)

    def trained(
        self,
        weights: np.ndarray,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rate: float,
    ) -> tuple[np.ndarray, int]:
        """Run one AdaGrad step per batch and return the new weights and the number of examples."""
        weights, grad_sq_sum, num_examples = (
            weights.copy(),
            np.full_like(weights, 1e-6),
            0,
        )
        dense_indices = np.arange(self.symbols * self.embedding, len(weights))
        for contexts, labels in batches:
            # Update only the batch's embeddings, so step cost is independent of vocabulary size.
            symbol_ids, local_ids = np.unique(contexts, return_inverse=True)
            indices = np.append(
                symbol_ids[:, None] * self.embedding + np.arange(self.embedding),
                dense_indices,
            )
            gradient = replace(self, symbols=len(symbol_ids)).gradient(
                weights[indices], local_ids, labels
            )
            grad_sq_sum[indices] += gradient * gradient
            weights[indices] -= learning_rate * gradient / np.sqrt(grad_sq_sum[indices])
            num_examples += len(labels)
        return weights, num_examples

    def _forward(
        self, weights: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the embedded inputs, hidden activations and logits.

        The logits have one column per context, shifted so that its maximum is 0.
        """
        embeddings, w_hidden, hidden_bias, w_output, class_bias = self._layers(weights)
        symbol_ids = np.moveaxis(np.atleast_3d(contexts), 2, 0)
        embedded = (
            embeddings.take(symbol_ids, axis=0)
            .sum(axis=0)
            .reshape(len(contexts), len(w_hidden))
        )
        activations = embedded @ w_hidden
        activations += hidden_bias
        np.maximum(activations, 0, out=activations)
        logits = w_output @ activations.T
        logits += class_bias
        logits -= logits.max(axis=0)
        return embedded, activations, logits

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.symbols, self.embedding),
            (self.context * self.embedding, self.hidden),
            (self.hidden,),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes()
        params = np.split(weights, list(accumulate(map(math.prod, shapes[:-1]))))
        return [
            param.reshape(shape) for param, shape in zip(params, shapes, strict=True)
        ]
