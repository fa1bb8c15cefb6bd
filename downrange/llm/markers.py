"""Validate the marker strings that delimit training text, and escape texts that contain them."""

import re
from collections.abc import Sequence
from itertools import product


def validate_markers(markers: Sequence[str]) -> None:
    """Reject markers that are too short, contain one another or have a suffix-prefix overlap."""
    for (i, first), (j, second) in product(enumerate(markers), repeat=2):
        overlaps = any(first.endswith(second[:size]) for size in range(1, len(second)))
        if len(first) < 2 or overlaps or (i != j and second in first):
            raise ValueError(
                f"the markers {first!r} and {second!r} cannot be told apart"
            )


class MarkerEscaper:
    r"""Escapes markers in a text by inserting ``escape_char`` after their first character.

    A marker that already looks escaped gets one more escape character: ``<s>`` becomes ``<\s>``,
    which becomes ``<\\s>``. This makes escaping reversible. All other text is left unchanged.
    """

    def __init__(self, markers: Sequence[str], escape_char: str):
        validate_markers(markers)
        if len(escape_char) != 1 or any(escape_char in marker for marker in markers):
            raise ValueError(
                "the escape sign must be one character that no marker holds"
            )
        self._sign = escape_char
        escape_pattern = re.escape(escape_char)
        marker_parts = [
            (re.escape(marker[0]), re.escape(marker[1:])) for marker in markers
        ]
        self._plain = re.compile(
            "|".join(
                f"{head}(?={escape_pattern}*{tail})" for head, tail in marker_parts
            )
        )
        self._escaped = re.compile(
            "|".join(
                f"{head}{escape_pattern}(?={escape_pattern}*{tail})"
                for head, tail in marker_parts
            )
        )

    def apply(self, text: str) -> str:
        """Escape ``text`` so that it contains no markers."""
        return self._plain.sub(lambda match: match[0] + self._sign, text)

    def undo(self, text: str) -> str:
        """Unescape ``text``; the inverse of ``apply``."""
        return self._escaped.sub(lambda match: match[0][0], text)
