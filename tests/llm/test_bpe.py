import json
import struct
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from downrange.llm import bpe
from downrange.llm.batches import to_bytes_list
from downrange.llm.token_ids import WordEncodingCache

TEXT_FRAGMENTS = [
    *"' s t re ve m ll d the é 1 ½ ! . 漢 😀 ́ <|endoftext|> <| |> aa".split()
]
TEXT_FRAGMENTS += [" ", " ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "\0"]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_overlapping_and_unreachable_merges_match_reference_tokenizer(tmp_path):
    merges = [
        tuple(pair.split("+")) for pair in "a+a b+c a+b ab+c aa+a aa+aa c+ab".split()
    ]
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), *map("".join, merges)]
    reference = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    reference.save(path := str(tmp_path / "small.json"))
    words = [
        "".join(letters)
        for n in range(7, 0, -1)
        for letters in product("abc", repeat=n)
    ]
    encoded = bpe.TrieEncoder(bpe.load_vocabulary(path)).encode(
        [w.encode() for w in words]
    )
    assert encoded == [pack_token_ids(reference.encode(word).ids) for word in words]


def test_word_cache_is_cleared_when_full():
    misses = []
    cache = WordEncodingCache(
        lambda words: misses.extend(words) or words, max_bytes=300
    )
    for words in ([b"a", b"b"], [b"b", b"c"], [b"a", b"c"]):
        assert to_bytes_list(cache.encode_texts(pa.array(words), [0, 1], [0, 2])) == [
            b"".join(words)
        ]
    assert misses == [b"a", b"b", b"c", b"a", b"c"]
