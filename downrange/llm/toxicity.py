"""Score documents for toxicity with a recurrent network trained on labelled documents.

The network (see ``recurrent`` and ``word_inputs``) scores overlapping windows that cover the whole
text, and a document's score is its maximum window score. The model is fitted on a bounded sample
and then broadcast, so scoring needs no shuffle. A score depends only on the document's text.
"""

import logging
from collections.abc import Callable, Iterator
from copy import deepcopy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    filter_slices,
    map_slices,
    offsets_to_parent_indices,
    concat_ranges,
    mark_run_starts,
)
from downrange.llm.recurrent import (
    Adam,
    Weights,
    backward,
    forward,
    init_weights,
    project_inputs,
    sigmoid,
)
from downrange.llm.tables import (
    finish_step,
    drop_null_doc_ids,
    text_or_empty,
    select_texts,
)
from downrange.llm.word_inputs import (
    N_INPUTS,
    SubwordIndices,
    pretrain_embeddings,
    tokenize_words,
    scatter_add_rows,
)
from downrange.runtime import create_local_df, spread

log = logging.getLogger(__name__)

SAMPLE_DOCUMENTS, SAMPLE_BYTES = 4000, 12 << 20

_WINDOW, _STRIDE, _UNITS = 64, 48, 8
_BATCH, _LEAST_STEPS_PER_EPOCH = 64, 80
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.03

# Adagrad's initial sum of squared gradients. Below it, updates to a rarely seen embedding row are
# proportional to its gradient.
_ADAGRAD_INITIAL_ACCUMULATOR = 1e-3

# One in _VALIDATION_SHARE texts per label is held out for validation. An epoch whose relative
# improvement in validation loss is below _LEAST_GAIN halves the learning rates, and training stops
# early after _PATIENCE such epochs.
_VALIDATION_SHARE = 8
_LEAST_GAIN = 0.02
_PATIENCE = 3

# Assumed fraction of incorrect labels, so the model is not forced to memorise individual texts.
_LABEL_NOISE = 0.1

# Windows per inference batch, sized so that their hidden states fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1024


class ToxicityModel(NamedTuple):
    """Trained network weights and the input embedding table. Both have a fixed size."""

    network: Weights
    table: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> ToxicityModel | None:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Documents are sampled by hash, and each label gets at most half of ``sample_documents`` and of
    ``sample_bytes``. Other label values are ignored, conflicting labels resolve to 1, and identical
    texts are deduplicated. Returns None unless both labels have a text that contains words.
    """
    sample = _collect_training_sample(
        _select_valid_utf8_texts(docs), labels, sample_documents // 2, sample_bytes // 2
    )
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Score each document from 0 to 1. The score is 0 if it has no words or ``model`` is None.

    Null text is treated as empty, longer texts get more windows, and ties between windows go to
    the first. Each input row with a ``doc_id`` produces one output row, including duplicates.
    Other columns are ignored.

    Returns:
        doc_id, score, n_windows and worst_word (the word offset of the highest-scoring window, or
        null if there is none).
    """
    schema = "doc_id bigint, score double, n_windows bigint, worst_word bigint"
    if model is None:
        zero = F.lit(0).cast("bigint")
        null_offset = F.lit(None).cast("bigint")
        scores = select_texts(docs).select("doc_id", F.lit(0.0), zero, null_offset)
        return scores.toDF("doc_id", "score", "n_windows", "worst_word")
    scorer = _broadcast_scorer(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return ([batch["doc_id"], *scorer(batch["text"])] for batch in batches)

    return map_slices(spread(_select_valid_utf8_texts(docs)), score_batches, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5
) -> DataFrame:
    """Drop rows whose text scores at or above ``threshold``, in a single scan with no join."""
    if model is None:
        return drop_null_doc_ids(docs).filter(F.lit(threshold > 0))
    scorer = _broadcast_scorer(docs.sparkSession, model)

    def is_below_threshold(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        return (scores < threshold for scores, *_ in map(scorer, batches))

    return filter_slices(
        spread(drop_null_doc_ids(docs)),
        F.make_valid_utf8(text_or_empty()),
        is_below_threshold,
    )


def score_texts(
    model: ToxicityModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's score, window count, and the word offset of its highest-scoring window."""
    tokens = tokenize_words(texts)
    windows, offsets = _build_windows(tokens)
    scores = np.zeros(len(texts))
    top_windows = np.zeros(len(texts), np.int64)
    has_words = np.diff(offsets) > 0
    if has_words.any():
        logits = _compute_logits(model, SubwordIndices.of(tokens.vocabulary), windows)
        top_windows[has_words] = _argmax_by_group(
            logits, offsets_to_parent_indices(offsets)
        )
        scores[has_words] = sigmoid(logits[top_windows[has_words]].astype(np.float64))
    return (
        scores,
        np.diff(offsets),
        pa.array((top_windows - offsets[:-1]) * _STRIDE, mask=~has_words),
    )


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 0) -> ToxicityModel | None:
    """Fit the network and embeddings to document-level labels, with early stopping.

    Each epoch reselects the highest-scoring window of every text and trains on those windows.
    """
    tokens = tokenize_words(texts)
    rng = np.random.default_rng(seed)
    windows, offsets = _build_windows(tokens)
    window_to_text = offsets_to_parent_indices(offsets)
    nonempty_ids = np.flatnonzero(np.diff(offsets))
    labels = toxic[nonempty_ids]
    if len(set(labels)) < 2:
        log.warning(
            "no toxicity model without words under both labels: every text will score 0"
        )
        return None
    train_mask, val_mask = _train_validation_split(labels)

    subwords, (text_ids, word_ids) = SubwordIndices.of(
        tokens.vocabulary
    ), _distinct_text_word_pairs(tokens)
    is_train_pair = np.isin(text_ids, nonempty_ids[train_mask])
    embeddings = pretrain_embeddings(
        subwords, word_ids[is_train_pair], toxic[text_ids[is_train_pair]], rng
    )
    model = ToxicityModel(init_weights(N_INPUTS, _UNITS, rng), embeddings)
    trainer = _Trainer(model, subwords)
    # The network is still untrained, so rank windows by their highest pretrained word score.
    logits = subwords.inputs(embeddings).sum(axis=1)[windows].max(axis=0)

    best_model = model
    best_loss = np.inf
    n_stalled_epochs = 0
    while n_stalled_epochs < _PATIENCE:
        top_windows = _argmax_by_group(logits, window_to_text)
        pools = [top_windows[train_mask & (labels == label)] for label in (0, 0, 0, 1)]
        for _ in range(max(train_mask.sum() // _BATCH, _LEAST_STEPS_PER_EPOCH)):
            batch = np.concatenate(
                [rng.choice(pool, _BATCH // len(pools)) for pool in pools]
            )
            trainer.step(
                windows[:, batch],
                toxic[window_to_text[batch]],
                pace=0.5**n_stalled_epochs,
            )
        logits = _compute_logits(model, subwords, windows)
        val_loss = _log_loss(logits[_argmax_by_group(logits, window_to_text)], labels)[
            0
        ][val_mask].mean()
        n_stalled_epochs += not val_loss < best_loss - _LEAST_GAIN * val_loss
        if val_loss < best_loss:
            best_model, best_loss = deepcopy(model), val_loss
    return best_model


class _Trainer:
    """Updates a model in place: Adam for the network, sparse Adagrad for the embedding rows."""

    def __init__(self, model: ToxicityModel, subwords: SubwordIndices):
        self._model, self._spellings = model, subwords
        self._adam = Adam(model.network)
        self._squares = np.zeros_like(model.table)

    def step(self, windows: np.ndarray, labels: np.ndarray, pace: float) -> None:
        (network, embeddings), local_ids, cache = (
            self._model,
            np.full(windows.shape, -1),
            [],
        )
        word_ids, local_ids[windows >= 0] = np.unique(
            windows[windows >= 0], return_inverse=True
        )
        subwords = self._spellings.take(word_ids)
        inputs = subwords.inputs(embeddings)
        logits = forward(network, project_inputs(network, inputs), local_ids, cache)
        d_logits = _log_loss(logits, labels)[1].astype(np.float32) / len(labels)
        gradients, d_inputs = backward(network, inputs[local_ids], cache, d_logits)
        self._adam.step(gradients, _NETWORK_RATE * pace)

        d_words = scatter_add_rows(
            d_inputs.reshape(-1, N_INPUTS), local_ids.ravel(), len(inputs)
        )
        rows, d_rows = subwords.gradient(d_words)
        self._squares[rows] = sum_squares = self._squares.take(rows, axis=0) + d_rows**2
        embeddings[rows] -= (
            _EMBEDDING_RATE
            * pace
            * d_rows
            / np.sqrt(sum_squares + _ADAGRAD_INITIAL_ACCUMULATOR)
        )


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log loss under label noise and its gradient with respect to the logits."""
    signs = 2 * labels - 1
    label_prob = sigmoid(signs * logits)
    noisy_prob = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * label_prob
    return (
        -np.log(noisy_prob),
        -signs * (noisy_prob - _LABEL_NOISE) * (1 - label_prob) / noisy_prob,
    )


def _train_validation_split(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stratified training and validation masks. A label too rare to split is in both."""
    train_mask, val_mask = np.ones((2, len(labels)), bool)
    for indices in (np.flatnonzero(labels == label) for label in (0, 1)):
        if len(indices) >= _VALIDATION_SHARE:
            train_mask[indices[_VALIDATION_SHARE - 1 :: _VALIDATION_SHARE]] = False
            val_mask[indices] = ~train_mask[indices]
    return train_mask, val_mask


def _broadcast_scorer(
    spark: SparkSession, model: ToxicityModel
) -> Callable[[pa.Array], tuple]:
    """Broadcast the model and return a function that runs ``score_texts`` with it on executors."""
    broadcast_model = spark.sparkContext.broadcast(tuple(model))
    return lambda texts: score_texts(ToxicityModel(*broadcast_model.value), texts)


def _select_valid_utf8_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def _collect_training_sample(
    texts: DataFrame, labels: DataFrame, docs_per_label: int, bytes_per_label: int
) -> pa.Table:
    """Collect the sampled texts and labels to the driver, sorted by label and doc_id hash."""
    labelled = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    labelled = labelled.agg(F.max("toxic").alias("toxic")).join(
        texts, "doc_id", "left_semi"
    )
    labelled = finish_step(labelled.withColumn("lot", F.xxhash64("doc_id")))
    clean, toxic = (
        labelled.filter(F.col("toxic") == y).orderBy("lot").limit(docs_per_label)
        for y in (0, 1)
    )
    candidates = finish_step(texts.join(F.broadcast(clean.union(toxic)), "doc_id"))

    selected = {}
    remaining_bytes = [bytes_per_label, bytes_per_label]
    sizes = candidates.select(
        "lot", "toxic", F.xxhash64("text"), F.octet_length("text")
    ).distinct()
    for id_hash, label, text_hash, n_bytes in sorted(sizes.collect()):
        if (text_hash, label) not in selected and n_bytes <= remaining_bytes[label]:
            selected[text_hash, label] = id_hash
            remaining_bytes[label] -= n_bytes
    selected_df = create_local_df(
        texts.sparkSession, zip(selected.values()), "lot bigint"
    )
    sample = (
        candidates.join(F.broadcast(selected_df), "lot", "left_semi")
        .dropDuplicates(["lot"])
        .toArrow()
    )
    return sample.sort_by([("toxic", "ascending"), ("lot", "ascending")])


def _build_windows(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows as [step, window] word codes, and each text's window offsets."""
    n_words = np.diff(tokens.bounds)
    n_windows = (n_words > 0) + -(-np.maximum(n_words - _WINDOW, 0) // _STRIDE)
    starts = (
        np.repeat(tokens.bounds[:-1], n_windows) + concat_ranges(0, n_windows) * _STRIDE
    )
    positions = starts + np.arange(_WINDOW)[:, None]
    in_bounds = positions < np.repeat(tokens.bounds[1:], n_windows)
    return np.where(
        in_bounds, tokens.codes.take(positions, mode="clip"), -1
    ), lengths_to_offsets(n_windows)


def _distinct_text_word_pairs(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word code) pairs as two parallel arrays."""
    pairs = np.sort(
        offsets_to_parent_indices(tokens.bounds) * len(tokens.vocabulary) + tokens.codes
    )
    return np.divmod(pairs[mark_run_starts(pairs)], len(tokens.vocabulary))


def _compute_logits(
    model: ToxicityModel, subwords: SubwordIndices, windows: np.ndarray
) -> np.ndarray:
    network = model.network
    projected = project_inputs(model.network, subwords.inputs(model.table))
    batches = np.array_split(
        windows, -(-windows.shape[1] // _WINDOW_BATCH_SIZE), axis=1
    )
    return np.concatenate([forward(network, projected, batch) for batch in batches])


def _argmax_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the index of the maximum value in each group. ``groups`` must be sorted ascending."""
    return np.lexsort([-values, groups])[mark_run_starts(groups)]
