"""Declarative chat templates that define the valid role order and how each turn is rendered."""

import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from pathlib import Path
from typing import NamedTuple

from downrange.llm.markers import MarkerEscaper

# Placeholders: a segment with this exact text is replaced by the turn's role or text.
ROLE, TEXT = "{role}", "{text}"

# The initial state, and the absorbing error state entered after an out-of-order turn.
START, REJECTED = "start", "rejected"


class Segment(NamedTuple):
    """A span of formatted text, and whether it contributes to the training loss."""

    text: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The definition of a chat format.

    Attributes:
        transitions: per state, a mapping from each allowed role to the next state.
        final_states: the states in which a conversation is complete.
        preludes: per state, the prefix emitted before the next turn.
        layouts: per role, the segments of a turn. The ``ROLE`` entry is the fallback for all other
            roles.
        controls: the control tokens that delimit the output and are escaped inside texts. One of
            them must follow each ``ROLE`` and ``TEXT`` placeholder.
    """

    transitions: Mapping[str, Mapping[str, str]]
    final_states: Sequence[str]
    preludes: Mapping[str, str]
    layouts: Mapping[str, Sequence[Segment]]
    controls: Sequence[str]
    escape_sign: str = "\\"


# An optional system turn, then alternating user and assistant turns. Tools reply to the assistant.
ALTERNATING_TRANSITIONS = {
    START: {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "informed"},
    "informed": {"tool": "informed", "assistant": "answered"},
}

INSTRUCT = ChatTemplate(
    transitions=ALTERNATING_TRANSITIONS,
    final_states=["answered"],
    preludes={START: "<s>"},
    layouts={
        "system": [Segment("[SYS]"), Segment(TEXT), Segment("[/SYS]")],
        "user": [Segment("[INST]"), Segment(TEXT), Segment("[/INST]")],
        "assistant": [Segment(TEXT, loss=True), Segment("</s>")],
        ROLE: [Segment(text) for text in ("[ROLE]", ROLE, "[SAYS]", TEXT, "[END]")],
    },
    controls=[
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[ROLE]",
        "[SAYS]",
        "[END]",
    ],
)

# ChatML. The loss mask includes the assistant's end-of-turn token, so the model learns to stop.
CHATML = ChatTemplate(
    transitions=ALTERNATING_TRANSITIONS,
    final_states=["answered"],
    preludes={},
    layouts={
        **{
            role: [
                Segment(f"<|im_start|>{role}\n"),
                Segment(TEXT, loss=role == "assistant"),
                Segment("<|im_end|>", loss=role == "assistant"),
                Segment("\n"),
            ]
            for role in ("system", "user", "assistant", "tool")
        },
        ROLE: [
            *map(Segment, ("<|im_start|>", ROLE, "<|im_sep|>", TEXT, "<|im_end|>\n"))
        ],
    },
    controls=["<|im_start|>", "<|im_sep|>", "<|im_end|>"],
)

TEMPLATES = {"instruct": INSTRUCT, "chatml": CHATML}


def load_template(source: str) -> ChatTemplate:
    """Look up one of ``TEMPLATES`` by name, or load a template's attributes from a JSON file.

    In the JSON file, a segment is either a string or a ``[text, loss]`` pair.
    """
    if source in TEMPLATES:
        return TEMPLATES[source]
    spec = json.loads(Path(source).read_text("utf-8"))
    layouts = {
        role: [
            Segment(part) if isinstance(part, str) else Segment(*part)
            for part in layout
        ]
        for role, layout in spec.pop("layouts").items()
    }
    return ChatTemplate(layouts=layouts, **spec)


class ChatStateMachine:
    """A template's finite-state machine. Rejects templates whose output does not round-trip."""

    def __init__(self, template: ChatTemplate):
        self._template = template
        self._escaping = MarkerEscaper(template.controls, template.escape_sign)
        target_states = (
            state
            for next_states in template.transitions.values()
            for state in next_states.values()
        )
        self.states = sorted({START, REJECTED, *target_states})
        self._readers = {
            role: self._reader(layout) for role, layout in template.layouts.items()
        }
        if ROLE not in self._readers or "role" not in self._readers[ROLE].groupindex:
            raise ValueError(
                f"a template needs the layout {ROLE}, which writes the role's name"
            )
        if len(set(self._readers.values())) < len(self._readers):
            raise ValueError("two roles have the same layout")
        self._refuse_imitations()

    def step(self, state: str, role: str) -> str:
        """Return the next state after a turn by ``role``."""
        return self._template.transitions.get(state, {}).get(role, REJECTED)

    def emit(self, state: str, role: str, text: str) -> Iterator[Segment]:
        """Yield the rendered segments of a turn that starts in ``state``."""
        preludes = self._template.preludes
        layouts = self._template.layouts
        if state in preludes:
            yield Segment(preludes[state])
        fields = {ROLE: role, TEXT: text}
        for segment in layouts.get(role, layouts[ROLE]):
            if segment.text in fields:
                segment = Segment(
                    self._escaping.apply(fields[segment.text]), segment.loss
                )
            yield segment

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text, yielding the role and text of each turn."""
        pos, unescape = 0, self._escaping.undo
        while pos < len(formatted):
            for role, pattern in self._readers.items():
                if match := pattern.match(formatted, pos):
                    yield unescape(match["role"]) if role == ROLE else role, unescape(
                        match["text"]
                    )
                    pos = match.end()
                    break
            else:
                raise ValueError(f"no turn of this template starts at character {pos}")

    def trained_text(self, segments: Iterable[Segment]) -> str:
        """Unescape and concatenate the segments under the loss mask."""
        return "".join(self._escaping.undo(text) for text, loss in segments if loss)

    def _refuse_imitations(self) -> None:
        """Check that turn content cannot be mistaken for the template's unescaped literals."""
        layouts = self._template.layouts
        preludes = self._template.preludes
        literals = {
            *preludes.values(),
            *(s.text for layout in layouts.values() for s in layout),
        }
        suffixes = sorted(
            {literal[i:] for literal in literals for i in range(len(literal))}
        )
        test_cases = [[(role, suffix)] for role, suffix in product(layouts, suffixes)]
        test_cases += [[(suffix, "")] for suffix in suffixes]
        test_cases += [
            [(first, ""), (second, "")] for first, second in product(layouts, repeat=2)
        ]
        for state, turns in product([REJECTED, *preludes], test_cases):
            text = "".join(
                segment.text for turn in turns for segment in self.emit(state, *turn)
            )
            if list(self.read(text)) != turns:
                raise ValueError(
                    f"the turns {turns} give {text!r}, which reads as other turns"
                )

    def _reader(self, layout: Sequence[Segment]) -> re.Pattern:
        controls = tuple(self._template.controls)
        parts = [segment.text for segment in layout]
        terminators = [
            next_part
            for part, next_part in pairwise([*parts, ""])
            if part in (ROLE, TEXT)
        ]
        if parts.count(TEXT) != 1 or not all(
            terminator.startswith(controls) for terminator in terminators
        ):
            raise ValueError(
                f"{parts} must hold {TEXT} once, and a control after each field"
            )
        first_chars = re.escape("".join(sorted({control[0] for control in controls})))
        content_regex = f"(?:[^{first_chars}]++|(?!{_regex_alternation(controls)}).)*+"
        fields = {
            ROLE: f"(?P<role>{content_regex})",
            TEXT: f"(?P<text>{content_regex})",
        }
        turn_regex = "".join(fields.get(part, re.escape(part)) for part in parts)
        return re.compile(
            f"(?:{_regex_alternation(self._template.preludes.values())})?{turn_regex}",
            re.DOTALL,
        )


def _regex_alternation(literals: Iterable[str]) -> str:
    return "|".join(map(re.escape, literals))
