"""Byte-level BPE that encodes each shared prefix only once.

Dropping the last token of an encoding leaves the encoding of the shorter text. A prefix is
therefore fully described by its last token: the unique token ending there that is compatible with
the preceding token (Berglund and van der Merwe, *Formalizing BPE Tokenization*, 2023).
Each task inserts its distinct uncached words into a trie and propagates these states in a
depth-first traversal. No shuffle is required.
"""

import json
import math
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downrange.llm.batches import (
    to_bytes_list,
    unflatten_bytes,
    flatten_bytes,
    map_slices,
)
from downrange.llm.bpe_words import WordSplitter
from downrange.llm.tables import select_texts
from downrange.llm.token_ids import BYTE_TO_CODE_POINT, ID_TYPE, WordEncodingCache

# A task clears its token-pair compatibility cache once it exceeds this many entries.
_MAX_PAIRS = 500_000

# Keep slices small: the trie of a slice's uncached words uses many times the slice's memory.
_SLICE_BYTES = 2 << 20

_ENCODED_SCHEMA = "doc_id bigint, token_ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


class Vocabulary(NamedTuple):
    """The tokens and merge rules of a byte-level BPE model."""

    ids: dict[bytes, int]
    # (left, right, merged) token ids, in the order in which the merges apply.
    merges: list[tuple[int, int, int]]
    # Special tokens that always encode to a single id, such as an end-of-text marker.
    reserved: dict[bytes, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file, rejecting options that would change its encodings.

    The file's truncation, padding and post-processing settings are ignored.
    """
    spec = json.loads(Path(path).read_text("utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    to_latin1 = {code_point: byte for byte, code_point in BYTE_TO_CODE_POINT.items()}
    vocab = model["vocab"]
    reserved = {token["content"].encode(): token["id"] for token in added_tokens}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    defined_ids = {token_id for token, token_id in vocab.items() if len(token) == 1}
    if len(defined_ids) != 256:
        raise ValueError(f"{path} must have a token for every byte")
    for left, right, merged in merges:
        if merged in defined_ids or not defined_ids >= {left, right}:
            raise ValueError(f"{path} must make each token once, from earlier ones")
        defined_ids.add(merged)
    ids = {
        s.translate(to_latin1).encode("latin-1"): i
        for s, i in vocab.items()
        if i in defined_ids
    }
    return Vocabulary(ids, merges, reserved)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Encode each document into packed ``token_ids``.

    Null or empty text produces no tokens, words are encoded whole regardless of length, and invalid
    UTF-8 is replaced with U+FFFD. Every row with a ``doc_id`` produces one output row, including
    duplicates, and empty input produces empty output. Other columns are ignored.

    ``with_decoded`` adds the ``text`` column of ``decode`` without a second Python worker.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode_slices(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        vocab = Vocabulary(*vocab_broadcast.value)
        splitter = WordSplitter(vocab.reserved)
        cache = WordEncodingCache(TrieEncoder(vocab).encode)
        token_bytes = _spellings(vocab)
        for batch in slices:
            data, text_offsets = flatten_bytes(batch["text"])
            word_offsets = splitter.word_bounds(data, text_offsets)
            words = unflatten_bytes(data, word_offsets).dictionary_encode()
            first_word_indices = np.searchsorted(word_offsets, text_offsets)
            ids = cache.encode_texts(
                words.dictionary, words.indices, first_word_indices
            )
            yield [
                batch["doc_id"],
                ids,
                *([_decode_tokens(ids, token_bytes)] if with_decoded else []),
            ]

    texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return map_slices(
        texts,
        encode_slices,
        _DECODED_SCHEMA if with_decoded else _ENCODED_SCHEMA,
        slice_bytes=_SLICE_BYTES,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, the packed ``token_ids`` and their decoded ``text``.

    Reserved tokens are included in the text and unknown ids are skipped. A sequence that ends
    mid-character produces U+FFFD, and null ids decode to an empty string.
    """
    token_bytes_broadcast = encoded.sparkSession.sparkContext.broadcast(
        _spellings(vocabulary)
    )

    def decode_slices(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [
                *batch.columns,
                _decode_tokens(batch["token_ids"], token_bytes_broadcast.value),
            ]
            for batch in slices
        )

    ids = encoded.select("doc_id", "token_ids")
    return map_slices(ids, decode_slices, _DECODED_SCHEMA, "token_ids", _SLICE_BYTES)


def _spellings(vocabulary: Vocabulary) -> pa.Array:
    """Build an id-to-bytes lookup array, with a trailing empty entry for unknown ids."""
    id_to_token = {
        i: token for token, i in [*vocabulary.ids.items(), *vocabulary.reserved.items()]
    }
    return pa.array(
        [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)],
        pa.large_binary(),
    )


def _decode_tokens(token_ids: pa.Array, token_bytes: pa.Array) -> list[str]:
    packed, row_offsets = flatten_bytes(token_ids)
    data, token_offsets = flatten_bytes(
        token_bytes.take(np.minimum(packed.view(ID_TYPE), len(token_bytes) - 1))
    )
    texts = to_bytes_list(
        unflatten_bytes(data, token_offsets[row_offsets // ID_TYPE.itemsize])
    )
    return [text.decode(errors="replace") for text in texts]


class TrieEncoder:
    """Encodes a batch of words in a single traversal of their trie."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = {
            (left, right): n for n, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._origins = dict.fromkeys(vocabulary.ids.values(), (-1, None, None))
        unreachable = set()
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            self._origins[merged] = (rank, left, right)
            if unreachable & {left, right} or not self._stay_apart(left, right, rank):
                unreachable.add(merged)
        self._ids = {
            token: i for token, i in vocabulary.ids.items() if i not in unreachable
        }
        self._pieces = {
            i: (len(token), _pack_token_id(i)) for token, i in self._ids.items()
        }
        self._reserved = {
            token: _pack_token_id(i) for token, i in vocabulary.reserved.items()
        }
        self._neighbours: dict[int, bool] = {}

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each word. Words must be distinct and non-empty."""
        if len(self._neighbours) > _MAX_PAIRS:
            self._neighbours.clear()
        encoded = {}
        # last_tokens[n] is the last token of the first n bytes on the path to the current node.
        last_tokens: list[int | None] = [None]
        stack = [(0, node) for node in _build_trie(words).values()]
        while stack:
            parent_depth, (word, depth, children) = stack.pop()
            del last_tokens[parent_depth + 1 :]
            self._extend(last_tokens, word, depth)
            if depth == len(word):
                encoded[word] = self._read_back(last_tokens)
            if children:
                stack += [(depth, child) for child in children.values()]
        encoded |= self._reserved
        return [encoded[word] for word in words]

    def _extend(self, last_tokens: list, word: bytes, depth: int) -> None:
        """Append the last token of each remaining prefix of ``word``, up to ``depth`` bytes."""
        get_token_id = self._ids.get
        pair_cache = self._neighbours
        for end in range(len(last_tokens), depth + 1):
            start = end
            while True:
                start -= 1
                token_id = get_token_id(word[start:end])
                if not start:
                    break
                if token_id is not None:
                    pair_key = last_tokens[start] << 32 | token_id
                    is_compatible = pair_cache.get(pair_key)
                    if is_compatible is None:
                        is_compatible = pair_cache[pair_key] = self._stay_apart(
                            last_tokens[start], token_id
                        )
                    if is_compatible:
                        break
            last_tokens.append(token_id)

    def _read_back(self, last_tokens: list) -> bytes:
        ids, end = [], len(last_tokens) - 1
        while end:
            length, packed = self._pieces[last_tokens[end]]
            ids.append(packed)
            end -= length
        return b"".join(reversed(ids))

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary of two tokens.

        Undoing the tokens' own merges in reverse order visits every pair that was ever adjacent at
        that boundary.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # On equal rank, the leftmost merge applies first.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


def _build_trie(words: list[bytes]) -> dict[int, list]:
    """Build a radix tree (path-compressed trie) of the words.

    A node is ``[word, depth, children by next byte]`` and represents ``word[:depth]``. It is
    terminal if ``depth == len(word)``.
    """
    root: dict[int, list] = {}
    for word in words:
        children, depth, length = root, 0, len(word)
        while node := children.get(word[depth]):
            node_word, node_depth, children = node
            depth += 1
            while (
                depth < node_depth
                and depth < length
                and node_word[depth] == word[depth]
            ):
                depth += 1
            if depth < node_depth:
                children = {node_word[depth]: node.copy()}
                node[1:] = depth, children
            if depth == length:
                node[0] = word
                break
        else:
            children[word[depth]] = [word, length, {}]
    return root


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(ID_TYPE.itemsize, "little")
