"""Per-table helper for ``table_repair`` that expands cell spans and realigns malformed rows.

A row is well-formed if its cells, plus those spanning into it, fill the columns exactly. Otherwise
it has missing or extra cells, and every possible alignment is ranked by its cells' scores. A column
is assigned a value only if all alignments scoring close to the best agree on it.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

# A cell scores from 0 to 1 in a column. These are the gap penalty for each run of missing or extra
# cells, and the score margin one alignment needs to beat another.
_DAMAGE_COST, _CLEAR_LEAD = 0.4, 0.2

# Scores how well a cell's text matches the column at a given index.
ScoreFn = Callable[[str | None, int], float]


class Cell(NamedTuple):
    """A cell's text, row span and column span."""

    text: str | None
    n_rows: int
    n_columns: int


class PlacedRow(NamedTuple):
    """A row with one value per column. ``is_sound`` means no malformed row contributed to it."""

    row_idx: int
    texts: list[str | None]
    repairs: list[str]
    is_sound: bool
    ambiguous: bool


def place_cells(
    rows: Sequence[Sequence[Cell]],
    is_data: Sequence[bool],
    width: int,
    score: ScoreFn | None,
) -> Iterator[PlacedRow]:
    """Yield a table's data rows. Without ``score``, malformed rows are laid out as in a browser."""
    # For each column, the latest cell's text and the exclusive end row of its span.
    texts, span_ends = [None] * width, [0] * width
    # Index of the first row that no cell from a malformed row spans into.
    first_valid_row = 0
    for row_idx, cells in enumerate(rows):
        free_columns = [
            column for column in range(width) if span_ends[column] <= row_idx
        ]
        starts, surplus = _place_in_order(cells, free_columns)
        has_spans = len(free_columns) < width or any(
            cell.n_columns > 1 for cell in cells
        )
        repairs = ["spanned_cells"] if has_spans else []
        ambiguous_columns = set()
        if surplus:
            first_valid_row = max(
                [first_valid_row, *(row_idx + cell.n_rows for cell in cells)]
            )
        if surplus and score and is_data[row_idx]:
            original_starts = starts
            starts, ambiguous_columns = _realign_cells(
                cells, free_columns, surplus > 0, score
            )
            repairs.append("extra_cells" if surplus > 0 else "missing_cells")
            repairs += ["shifted_cells"] if starts != original_starts else []
        for column in free_columns:
            texts[column] = None
        for cell, start in zip(cells, starts):
            for column in (
                ()
                if start is None
                else free_columns[start : _next_free_index(cell, start, free_columns)]
            ):
                texts[column] = None if column in ambiguous_columns else cell.text
                span_ends[column] = row_idx + cell.n_rows
        if is_data[row_idx]:
            yield PlacedRow(
                row_idx,
                texts.copy(),
                repairs,
                row_idx >= first_valid_row,
                bool(ambiguous_columns),
            )


def _realign_cells(
    cells: Sequence[Cell], free_columns: list[int], has_surplus: bool, score: ScoreFn
) -> tuple[list[int | None], set[int]]:
    """Return each cell's best start index in ``free_columns``, and the ambiguous columns.

    Uses dynamic programming over states of (cells consumed, columns consumed, whether the last step
    was a gap). Each transition places a cell, skips an extra cell or leaves a column empty.
    """
    transitions = []
    forward_scores = {(0, 0, False): 0.0}
    backpointers = {}
    for i in range(len(cells) + 1):
        for j in range(len(free_columns) + 1):
            for state in sorted(forward_scores.keys() & {(i, j, False), (i, j, True)}):
                moves = []
                if i < len(cells) and j < len(free_columns):
                    match_score = score(cells[i].text, free_columns[j])
                    moves.append(
                        (
                            (i + 1, _next_free_index(cells[i], j, free_columns), False),
                            match_score,
                        )
                    )
                if (i or not free_columns) and (
                    i < len(cells) if has_surplus else j < len(free_columns)
                ):
                    gap_state = (i + has_surplus, j + (not has_surplus), True)
                    moves.append((gap_state, 0.0 if state[2] else -_DAMAGE_COST))
                for next_state, gain in moves:
                    transitions.append((state, next_state, gain))
                    if (
                        next_state not in forward_scores
                        or forward_scores[state] + gain >= forward_scores[next_state]
                    ):
                        forward_scores[next_state], backpointers[next_state] = (
                            forward_scores[state] + gain,
                            state,
                        )

    backward_scores = {
        state: 0.0
        for state in forward_scores
        if state[:2] == (len(cells), len(free_columns))
    }
    best_state = max(backward_scores, key=forward_scores.get)
    candidates = defaultdict(set)
    for state, next_state, gain in reversed(transitions):
        if next_state in backward_scores:
            suffix_score = gain + backward_scores[next_state]
            backward_scores[state] = max(
                backward_scores.get(state, suffix_score), suffix_score
            )
            if (
                forward_scores[state] + suffix_score
                > forward_scores[best_state] - _CLEAR_LEAD
            ):
                for column in free_columns[state[1] : next_state[1]]:
                    candidates[column].add(
                        None if next_state[2] else cells[state[0]].text
                    )

    starts = [None] * len(cells)
    while prev_state := backpointers.get(best_state):
        if not best_state[2]:
            starts[prev_state[0]] = prev_state[1]
        best_state = prev_state
    return starts, {column for column, values in candidates.items() if len(values) > 1}


def _next_free_index(cell: Cell, start: int, free_columns: list[int]) -> int:
    """Return the next index in ``free_columns`` after a cell placed at index ``start``."""
    return bisect_left(free_columns, free_columns[start] + cell.n_columns)


def _place_in_order(
    cells: Sequence[Cell], free_columns: list[int]
) -> tuple[list[int | None], int]:
    """Place cells left to right, as a browser would, and return their start indices and surplus.

    A positive surplus counts extra cells; a negative one counts unfilled columns.
    """
    starts, index = [], 0
    for cell in cells:
        starts.append(index if index < len(free_columns) else None)
        index = (
            _next_free_index(cell, index, free_columns)
            if index < len(free_columns)
            else index
        )
    return starts, starts.count(None) + index - len(free_columns)
