"""Encode texts with a ``tokenizers`` library file, caching token ids per word where that is safe."""

import json
import re
import struct
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from downrange.llm.batches import (
    NOT_SPACE,
    to_bytes_list,
    unflatten_bytes,
    flatten_bytes,
    split_words,
)
from downrange.llm.token_ids import (
    BYTE_TO_CODE_POINT,
    EncoderFactory,
    WordEncodingCache,
)

# Normalizer and pre-tokenizer steps of a tokenizer that lower-cases, splits on whitespace and drops it.
_CASELESS_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Those steps never split a word of lower-case Latin-1 letters, so it can go straight to the model.
_PLAIN_WORD = re.compile(rb"(?:[a-z]+|\xc3[\x9f-\xb6\xb8-\xbf])++")


def make_library_encoder_factory(spark: SparkSession, path: str) -> EncoderFactory:
    """Return a factory, to be called in a task, for an encoder from texts to packed token ids.

    The ids match ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or
    padding. Any tokenizer works; one known to encode words independently is several times faster.
    """
    tokenizer_json = Path(path).read_text("utf-8")
    spec = json.loads(tokenizer_json)
    steps = [
        *(spec["normalizer"] or {}).get("normalizers", []),
        *(spec["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    added_token_matches = (
        re.fullmatch(r"<[^\s,.]+>", token["content"]) for token in spec["added_tokens"]
    )
    by_word = (
        steps == _CASELESS_WORD_STEPS
        and all(added_token_matches)
        and not spec["model"].get("dropout")
    )
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def get_worker_encoder() -> Callable[[pa.Array], pa.Array]:
        # A worker reuses its copy of a broadcast across tasks, so the word cache persists too.
        if "encoder" not in (worker_state := broadcast_state.value):
            worker_state["encoder"] = _make_encoder(worker_state["definition"], by_word)
        return worker_state["encoder"]

    return get_worker_encoder


def _make_encoder(tokenizer_json: str, by_word: bool) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode_text(text: bytes) -> bytes:
        if by_word and _PLAIN_WORD.fullmatch(text):
            byte_level_word = text.decode("latin-1")
            byte_level_word = (
                byte_level_word
                if text.isascii()
                else byte_level_word.translate(BYTE_TO_CODE_POINT)
            )
            ids = [token.id for token in model.tokenize(byte_level_word)]
        else:
            ids = tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    word_cache = WordEncodingCache(partial(map, encode_text))

    def encode_by_word(texts: pa.Array) -> pa.Array:
        words = split_words(_normalize_word_variants(texts), NOT_SPACE, fold_case=False)
        return word_cache.encode_texts(words.vocabulary, words.codes, words.bounds)

    def encode_full_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(encode_text, to_bytes_list(texts.cast(pa.binary()))), pa.large_binary()
        )

    return encode_by_word if by_word else encode_full_texts


def _normalize_word_variants(texts: pa.Array) -> pa.Array:
    """Lower-case word initials and split off trailing commas and periods; token ids are unchanged."""
    data, offsets = flatten_bytes(texts)
    prev_bytes = data[:-2]
    current_bytes = data[1:-1]
    next_bytes = data[2:]
    # A byte from 0xCC up may start a combining mark, and some marks compose with only one case.
    is_initial_capital = (
        (current_bytes - ord("A") < 26) & (prev_bytes == ord(" ")) & (next_bytes < 0xCC)
    )
    is_trailing_punct = ((current_bytes == ord(",")) | (current_bytes == ord("."))) & (
        prev_bytes - ord("a") < 26
    )
    data = data.copy()
    data[np.flatnonzero(is_initial_capital) + 1] += ord("a") - ord("A")
    space_positions = np.flatnonzero(is_trailing_punct) + 1
    return unflatten_bytes(
        np.insert(data, space_positions, ord(" ")),
        offsets + np.searchsorted(space_positions, offsets),
    )
