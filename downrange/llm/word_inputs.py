"""Word and subword embeddings that form the inputs of the toxicity network.

A word's input is its own embedding concatenated with the sum of its character n-gram embeddings, so
out-of-vocabulary words are represented by their subwords (Bojanowski et al., *Enriching Word
Vectors with Subword Information*, 2017). Words and n-grams are hashed to rows of a single embedding
table, which is trained by gradient descent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from downrange.llm.batches import (
    ALPHANUMERIC_OR_NON_ASCII,
    NOT_SPACE,
    TokenizedTexts,
    lengths_to_offsets,
    read_uint64_windows,
    flatten_bytes,
    hash_words,
    offsets_to_parent_indices,
    concat_ranges,
    scramble,
    split_words,
)

_GRAM_LENGTHS = np.array([4, 5, 6, 8])
_ROW_BITS, _WIDTH = 21, 4
N_INPUTS = 2 * _WIDTH

# N-grams are hashed and summed in batches of this size, regardless of word length.
_GRAM_BATCH_SIZE = 1 << 16

# Pretraining: Adagrad learning rate, L1 penalty, initial word logit, and the convergence tolerance
# (relative improvement over two steps).
_PRETRAINING_RATE = 0.6
_SPARSITY = 1.0
_PRIOR_LOGIT = -1.5
_LEAST_GAIN = 1e-2

# Words in at least _COMMON_TEXTS texts have their remaining dimensions randomly initialised with
# standard deviation _SPREAD, so the network can distinguish them.
_COMMON_TEXTS, _SPREAD = 20, 0.5


class SubwordIndices(NamedTuple):
    """Embedding row indices of words. Word ``i`` has the n-grams ``bounds[i]:bounds[i + 1]``."""

    words: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> SubwordIndices:
        """Hash each word, and its byte n-grams after padding it with a space on each side."""
        data, offsets = flatten_bytes(vocabulary)
        byte_windows = read_uint64_windows(
            np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" "))
        )
        ends = offsets[1:] + 2 * np.arange(1, len(offsets))
        ngram_rows = []
        masks = np.array(
            [(1 << 8 * length) - 1 for length in _GRAM_LENGTHS.tolist()], np.uint64
        )
        remaining = np.repeat(ends, np.diff(offsets) + 2) - np.arange(len(byte_windows))
        for start in range(0, len(byte_windows), _GRAM_BATCH_SIZE):
            batch = slice(start, start + _GRAM_BATCH_SIZE)
            in_bounds = remaining[batch, None] >= _GRAM_LENGTHS
            ngram_rows.append(
                _hash_to_rows((byte_windows[batch, None] & masks)[in_bounds])
            )
        ngram_counts = np.maximum(np.diff(offsets)[:, None] + 3 - _GRAM_LENGTHS, 0).sum(
            axis=1
        )
        word_rows = _hash_to_rows(hash_words(vocabulary, NOT_SPACE)[0])
        return cls(
            word_rows, np.concatenate(ngram_rows), lengths_to_offsets(ngram_counts)
        )

    def take(self, word_ids: np.ndarray) -> SubwordIndices:
        """Select the words at the given indices."""
        ngram_counts = self.bounds[word_ids + 1] - self.bounds[word_ids]
        ngram_rows = self.grams[concat_ranges(self.bounds[word_ids], ngram_counts)]
        return SubwordIndices(
            self.words[word_ids], ngram_rows, lengths_to_offsets(ngram_counts)
        )

    def inputs(self, embeddings: np.ndarray) -> np.ndarray:
        """Return each word's input vector, followed by a zero vector for padding."""
        vectors = np.zeros((len(self.words) + 1, N_INPUTS), embeddings.dtype)
        vectors[:-1, :_WIDTH] = embeddings.take(self.words, axis=0)
        for start in range(0, len(self.grams), _GRAM_BATCH_SIZE):
            ngram_rows = self.grams[start : start + _GRAM_BATCH_SIZE]
            low, high = np.searchsorted(
                self.bounds, [start, start + len(ngram_rows) - 1], "right"
            )
            offsets = (self.bounds[low - 1 : high + 1] - start).clip(0, len(ngram_rows))
            nonempty = np.flatnonzero(np.diff(offsets))
            sums = np.add.reduceat(
                embeddings.take(ngram_rows, axis=0), offsets[nonempty]
            )
            vectors[low - 1 + nonempty, _WIDTH:] += sums
        return vectors

    def gradient(self, d_inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through ``inputs``, returning embedding row indices and their gradients."""
        rows, inverse = np.unique(
            np.append(self.words, self.grams), return_inverse=True
        )
        terms = np.vstack(
            [
                d_inputs[:-1, :_WIDTH],
                d_inputs[offsets_to_parent_indices(self.bounds), _WIDTH:],
            ]
        )
        return rows, scatter_add_rows(terms, inverse, len(rows))


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize valid UTF-8 texts into lowercase alphanumeric words."""
    tokens = split_words(texts, ALPHANUMERIC_OR_NON_ASCII)
    lowercased = pc.utf8_lower(
        tokens.vocabulary.cast(pa.large_string())
    ).dictionary_encode()
    return tokens._replace(
        vocabulary=lowercased.dictionary,
        codes=lowercased.indices.to_numpy()[tokens.codes],
    )


def pretrain_embeddings(
    subwords: SubwordIndices,
    word_ids: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Pretrain the embeddings by gradient descent, with each word predicting its text's label.

    The network learns only from a text's most toxic word, so it would see rare words and n-grams
    too seldom. Here every word contributes: it multiplies the odds by 1 + exp(s), where s sums the
    first dimension of its embedding rows.
    """
    rows, inverse = np.unique(
        np.append(subwords.words, subwords.grams), return_inverse=True
    )
    parent_words = np.append(
        np.arange(len(subwords.words)), offsets_to_parent_indices(subwords.bounds)
    )
    n_total, n_toxic = (
        np.bincount(word_ids, bin_weights, len(subwords.words))
        for bin_weights in (None, labels)
    )
    prior_odds = (n_toxic.sum() + 1) / ((n_total - n_toxic).sum() + 1)
    weights = np.zeros(len(rows))
    sum_squares = np.ones(len(rows))
    losses = []
    while len(losses) < 3 or np.ptp(losses[-3:]) > _LEAST_GAIN * (
        1 + losses[0] - min(losses)
    ):
        lift = np.exp(
            (np.bincount(parent_words, weights[inverse]) + _PRIOR_LOGIT).clip(max=30)
        )
        odds = prior_odds * (1 + lift)
        log_loss = (n_total * np.log1p(odds) - n_toxic * np.log(odds)).sum()
        losses.append(log_loss + _SPARSITY * weights.sum())
        d_logits = (n_total * odds / (1 + odds) - n_toxic) * lift / (1 + lift)
        gradient = np.bincount(inverse, d_logits[parent_words])
        sum_squares += gradient**2
        weights = (
            weights - _PRETRAINING_RATE * (gradient + _SPARSITY) / np.sqrt(sum_squares)
        ).clip(0)
    embeddings = np.zeros((1 << _ROW_BITS, _WIDTH), np.float32)
    embeddings[rows, 0] = weights
    frequent_rows = subwords.words[n_total >= _COMMON_TEXTS]
    embeddings[frequent_rows, 1:] = rng.normal(
        0, _SPREAD, (len(frequent_rows), _WIDTH - 1)
    )
    return embeddings


def scatter_add_rows(
    values: np.ndarray, indices: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum the rows of ``values`` by output index, where -1 refers to the last output row."""
    indices = indices % n_rows
    sums = [np.bincount(indices, column, n_rows) for column in values.T]
    return np.stack(sums, axis=1).astype(values.dtype)


def _hash_to_rows(values: np.ndarray) -> np.ndarray:
    return (scramble(values) >> np.uint64(64 - _ROW_BITS)).astype(np.int32)
