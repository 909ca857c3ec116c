"""Shard capacity constraints. They operate on per-shard byte counts, never on individual documents."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple


class Move(NamedTuple):
    """A proposed move of one bucket (`lot`) of documents, totalling `size` bytes, from `shard` to `target`."""

    priority: int
    lot: int
    shard: int
    target: int
    size: int


@dataclass(frozen=True)
class Quotas:
    """Shard size bounds: within relative tolerance `slack` of `share`, after `ballast` unassigned bytes are added."""

    share: float
    slack: float
    ballast: int

    def refuse(
        self, moves: Sequence[Move], loads: Sequence[int]
    ) -> tuple[list[Move], list[int]]:
        """Reject moves that violate the quotas, lowest priority first, and return them with the resulting loads.

        Outgoing bytes free capacity for incoming ones, so even full shards can swap documents. A shard
        that already violates a bound does not move further from it.
        """
        max_load = self.share * (1 + self.slack)
        min_load = self.share * (1 - self.slack)
        new_loads = list(loads)
        accepted = dict.fromkeys(sorted(moves))
        rejected = []

        def transfer_load(move: Move, size: int) -> None:
            new_loads[move.shard] -= size
            new_loads[move.target] += size

        def overfills_target(move: Move) -> bool:
            return new_loads[move.target] > max(max_load, loads[move.target])

        def underfills_source(move: Move) -> bool:
            is_below_min = new_loads[move.shard] < min(min_load, loads[move.shard])
            return (
                is_below_min
                and sum(max(min_load - load, 0) for load in new_loads) > self.ballast
            )

        def reject_moves(violates_quota: Callable[[Move], bool]) -> bool:
            previous_count = len(rejected)
            for move in filter(violates_quota, list(accepted)):
                transfer_load(move, -move.size)
                rejected.append(move)
                del accepted[move]
            return len(rejected) > previous_count

        for move in moves:
            transfer_load(move, move.size)
        # An overfilled shard makes the others look underfilled, so always enforce upper bounds first.
        while reject_moves(overfills_target) or reject_moves(underfills_source):
            continue
        return rejected, new_loads


def compute_balancing_splits(loads: Sequence[int], size: int) -> list[float]:
    """Return offsets that split `size` bytes into one range per shard, equalising the least-loaded shards."""
    cumulative_loads = enumerate(accumulate(sorted(loads)), start=1)
    target_load = min((size + total) / count for count, total in cumulative_loads)
    return list(accumulate(max(target_load - load, 0.0) for load in loads))[:-1]
