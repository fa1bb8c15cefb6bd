"""A k-way merge using a loser tree, with one comparison per tree level for each item."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

T = TypeVar("T")


def merge_runs(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs, buffering one item per run. Ties go to the earlier run.

    Run ``i`` is leaf ``k + i`` of a binary tree whose internal nodes store the loser of their match.
    When the winning run advances, only the matches on its path to the root are replayed (Knuth,
    *The Art of Computer Programming*, 5.4.1).
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)

    def advance(run_idx: int) -> tuple:
        for item in iterators[run_idx]:
            return False, item, run_idx
        return True, None, run_idx

    winners = [None] * k + [advance(run_idx) for run_idx in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1] if k else (True,)
    while not winner[0]:
        _, item, run_idx = winner
        yield item
        winner, node = advance(run_idx), k + run_idx
        while node := node >> 1:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
