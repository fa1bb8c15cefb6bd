"""Count phrases in a prefix-free parse of the corpus, so that repeated text is scanned only once.

See Boucher et al., *Prefix-Free Parsing for Building Big BWTs*, 2019.

A window of words whose hash is divisible by a fixed modulus is a *trigger*. A *chunk* runs from one
trigger through the next, so adjacent chunks overlap by one window and a passage is chunked the same
way wherever it occurs. The distinct chunks and their frequencies form the *dictionary*. A phrase of
at most ``window + 1`` words is fully contained in the last chunk that contains its first word. It
is counted only there, weighted by that chunk's frequency.

Texts are lower-cased (A-Z only) and split into *clauses* at punctuation and line breaks. Spaces and
tabs separate the words of a clause, and phrases never cross clause boundaries.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downrange.llm.batches import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    flatten_bytes,
    hash_words,
    map_slices,
    offsets_to_parent_indices,
    scramble,
    split_words,
)
from downrange.llm.bloom import BloomFilter

CHUNK_WORDS = 32

# Text without triggers, which is usually periodic, is split at this multiple of the target length.
_MAX_CHUNK_WORDS = 64

_IS_CLAUSE_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_BYTE = ~_IS_CLAUSE_DELIMITER & ~np.isin(np.arange(256), list(b" \t"))


def build_chunk_dictionary(
    texts: DataFrame, window: int, chunk_words: int = CHUNK_WORDS
) -> DataFrame:
    """Split each ``text`` into chunks of about ``chunk_words`` words and count them per ``lang``.

    Returns:
        lang, chunk, n_shared (the number of trailing words shared with the next chunk) and frequency.
    """

    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            words = split_words(batch["text"], _IS_WORD_BYTE)
            text_idx = offsets_to_parent_indices(words.bounds)
            positions = np.arange(len(words.codes))
            text_start = words.bounds[text_idx]
            text_end = words.bounds[text_idx + 1]
            is_trigger = _hash_word_windows(words, window) % chunk_words == 0
            is_boundary = (is_trigger & (positions + window <= text_end)) | (
                positions == text_start
            )
            words_since_boundary = positions - np.maximum.accumulate(
                positions * is_boundary
            )
            first_words = np.flatnonzero(
                words_since_boundary % (_MAX_CHUNK_WORDS * chunk_words) == 0
            )
            next_first_words = np.append(first_words, len(positions))[1:]
            n_shared = np.minimum(text_end[first_words] - next_first_words, window)

            last_words = next_first_words + n_shared - 1
            byte_starts, byte_ends = (
                words.starts[first_words],
                words.starts[last_words] + words.lengths[last_words],
            )
            lowercased = flatten_bytes(batch["text"])[0].tobytes().lower()
            chunks = [
                lowercased[start:end]
                for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
            ]
            yield [batch["lang"].take(text_idx[first_words]), chunks, n_shared]

    chunks = map_slices(
        texts, split_into_chunks, "lang string, chunk binary, n_shared int"
    )
    return chunks.groupBy(*chunks.columns).agg(F.count("*").alias("frequency"))


def count_phrases_in_chunks(
    dictionary: DataFrame,
    sizes: Sequence[int],
    subphrase_filter: BloomFilter | None = None,
) -> DataFrame:
    """Return lang, phrase and count for phrases of the given ``sizes``, joined by single spaces.

    The phrase of size 0 is empty and occurs once per word. If ``subphrase_filter`` is given (see
    ``build_phrase_filter``), a phrase is counted only if it passes the filter both without its
    first word and without its last.
    """
    broadcast_filter = dictionary.sparkSession.sparkContext.broadcast(subphrase_filter)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            words = split_words(batch["chunk"], _IS_WORD_BYTE, fold_case=False)
            chunk_idx = offsets_to_parent_indices(words.bounds)
            has_next = _has_next_word_in_clause(batch["chunk"], words)
            overlap_starts = words.bounds[1:] - batch["n_shared"].to_numpy()
            candidate_starts = np.flatnonzero(
                np.arange(len(chunk_idx)) < overlap_starts[chunk_idx]
            )
            for size in sizes:
                phrase_starts = candidate_starts
                for offset in range(size - 1):
                    phrase_starts = phrase_starts[has_next[phrase_starts + offset]]
                if broadcast_filter.value is not None:
                    passes_filter = broadcast_filter.value.may_hold(
                        _hash_word_windows(words, size - 1)
                    )
                    phrase_starts = phrase_starts[
                        passes_filter[phrase_starts] & passes_filter[phrase_starts + 1]
                    ]
                yield _aggregate_phrase_counts(
                    batch, words, chunk_idx[phrase_starts], phrase_starts, size
                )

    partial_counts = map_slices(
        dictionary,
        count_batches,
        "lang string, phrase binary, count bigint",
        by="chunk",
    )
    totals = partial_counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return totals.withColumn("phrase", F.col("phrase").cast("string"))


def build_phrase_filter(phrases: DataFrame, size: int, max_bytes: int) -> BloomFilter:
    """Build a size-bounded Bloom filter over the ``phrase`` column, whose values have ``size`` words."""

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            words = split_words(batch["phrase"], _IS_WORD_BYTE, fold_case=False)
            yield [_hash_word_windows(words, size)[words.bounds[:-1]].view(np.int64)]

    hashes = map_slices(
        phrases.select("phrase"), hash_phrases, "hash bigint", by="phrase"
    )
    return BloomFilter.of(hashes, phrases.count(), max_bytes)


def _hash_word_windows(words: TokenizedTexts, size: int) -> np.ndarray:
    """Hash the window of ``size`` words starting at each word, ignoring text boundaries."""
    word_hashes = hash_words(words.vocabulary, _IS_WORD_BYTE)[0][words.codes]
    hashes = word_hashes.copy()
    for offset in range(1, size):
        hashes[:-offset] = hashes[:-offset] * HASH_MULTIPLIER + word_hashes[offset:]
    return scramble(hashes)


def _has_next_word_in_clause(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words that are followed by another word in the same clause."""
    data, _ = flatten_bytes(texts)
    delimiter_positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_CLAUSE_DELIMITER.tobytes()), bool)
    )
    continues_clause = np.ones(len(words.codes) + 1, bool)
    continues_clause[np.searchsorted(words.starts, delimiter_positions)] = False
    continues_clause[words.bounds] = False
    return continues_clause[1:]


def _aggregate_phrase_counts(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    chunk_idx: np.ndarray,
    phrase_starts: np.ndarray,
    size: int,
) -> list[pa.Array]:
    """Sum phrase counts grouped by word codes, decoding the phrases only after aggregation."""
    langs = batch["lang"].dictionary_encode()
    code_cols = {
        f"word{offset}": words.codes[phrase_starts + offset] for offset in range(size)
    }
    base_cols = {
        "lang": langs.indices.take(chunk_idx),
        "weight": batch["frequency"].take(chunk_idx),
    }
    groups = pa.table(base_cols | code_cols).group_by(
        ["lang", *code_cols], use_threads=False
    )
    totals = groups.aggregate([("weight", "sum")])
    decoded_words = words.vocabulary.take(
        np.array([totals[name] for name in code_cols], np.int32).T.ravel()
    )
    word_lists = pa.LargeListArray.from_arrays(
        np.arange(len(totals) + 1) * size, decoded_words
    )
    phrases = pc.binary_join(word_lists, pa.scalar(b" ", decoded_words.type))
    lang_codes, counts = (
        totals[name].combine_chunks() for name in ("lang", "weight_sum")
    )
    return [langs.dictionary.take(lang_codes), phrases, counts]
