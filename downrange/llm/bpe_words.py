"""Pre-tokenization for byte-level BPE: split texts into words. Tokens never span two words."""

import re
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from downrange.llm.batches import concat_ranges, mark_run_starts

_LETTER, _NUMBER, _SYMBOL, _SPACE = 1, 2, 3, 4

# English contraction suffixes, which form one word with the preceding apostrophe.
_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class WordSplitter:
    """Splits text into runs of letters, numbers, symbols or whitespace, and ``reserved`` tokens."""

    def __init__(self, reserved: Iterable[bytes]):
        longest_first = sorted(reserved, key=len, reverse=True)
        self._reserved = longest_first and re.compile(
            b"|".join(map(re.escape, longest_first))
        )
        self._classes = np.zeros(0x110000, np.uint8)
        self._byte_classes = self._classify(np.arange(256)).tobytes()

    def word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the word boundary offsets in a buffer of concatenated UTF-8 texts."""
        raw = data.tobytes()
        classes = self._classes_of(raw, data)
        reserved_spans = self._find_reserved(raw, text_offsets.tolist())
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[reserved_spans.ravel()] = True
        is_word_start = np.append(mark_run_starts(classes), True) | is_hard_boundary

        # Split off the last whitespace character before a word; a plain space prefixes that word.
        last_whitespace = np.flatnonzero(
            (classes == _SPACE) & is_word_start[1:] & ~is_hard_boundary[1:]
        )
        is_word_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        for _ in range(2):
            last_whitespace -= data[last_whitespace] >> 6 == 0b10
        is_word_start[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + distance]]
                matches = matches[data[matches + distance] == letter]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        is_word_start[
            concat_ranges(
                reserved_spans[:, 0] + 1,
                reserved_spans[:, 1] - reserved_spans[:, 0] - 1,
            )
        ] = False
        return np.flatnonzero(is_word_start)

    def _find_reserved(self, raw: bytes, text_offsets: list[int]) -> np.ndarray:
        text_spans = zip(text_offsets, text_offsets[1:]) if self._reserved else ()
        spans = [
            match.span()
            for text_span in text_spans
            for match in self._reserved.finditer(raw, *text_span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classes_of(self, raw: bytes, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = np.frombuffer(raw.translate(self._byte_classes), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._classify(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Uncached ones are classified by ``tokenizers``, since Unicode versions disagree on some.
        """
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._classes[code_points] == 0]
        ).tolist():
            samples = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}.items()
            matching_classes = (
                char_class
                for char_class, sample in samples
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matching_classes, _SPACE)
        return self._classes[code_points]
