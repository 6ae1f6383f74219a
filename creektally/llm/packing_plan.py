"""Plan sequence packing from a histogram of piece lengths.

Each step repeats a combination of lengths as many times as the counts allow, so plan size and
planning time depend on the sequence capacity rather than the corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple


class Layout(NamedTuple):
    """A group of sequences with the same piece counts per length and ``gap`` unused tokens each."""

    pieces: Counter[int]
    sequences: int
    gap: int


class PieceInventory:
    """Remaining pieces, with hash indexes from a total length to combinations that sum to it.

    Each total is indexed lazily on first lookup. Counts only decrease, so exhausted entries are
    evicted permanently. Triples combine a single piece with an entry from the pair index.
    """

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)
        self._pairs: dict[int, list[int]] = {}
        self._triples: dict[int, list[int]] = {}

    def take(self, pieces: Mapping[int, int], repeats: int = 1) -> None:
        """Remove ``repeats`` copies of the given pieces from the inventory."""
        for length, count in pieces.items():
            self.counts[length] -= count * repeats
            if repeats and not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]

    def supply(self, pieces: Mapping[int, int]) -> int:
        """Return how many copies of this combination of pieces are still available."""
        return min(self.counts[length] // count for length, count in pieces.items())

    def longest(self, max_length: int) -> int | None:
        """Return the longest available length up to ``max_length``, or None if there is none."""
        index = bisect_right(self.lengths, max_length)
        return self.lengths[index - 1] if index else None

    def complement(self, gap: int) -> Counter[int] | None:
        """Find one, two or three pieces that fill the gap exactly.

        Prefers fewer pieces of similar length, saving short pieces for the gaps that need them.
        """
        if self.counts[gap]:
            return Counter([gap])
        if shorter_lengths := self._shorter_of_pairs(gap):
            return Counter([shorter_lengths[-1], gap - shorter_lengths[-1]])
        return self._triple(gap)

    def _shorter_of_pairs(self, total: int) -> list[int]:
        if total not in self._pairs:
            candidates = self._between(total - self.lengths[-1], total // 2)
            self._pairs[total] = [
                length for length in candidates if self.counts[total - length]
            ]
        shorter_lengths = self._pairs[total]
        while shorter_lengths and not self.supply(
            Counter([shorter_lengths[-1], total - shorter_lengths[-1]])
        ):
            shorter_lengths.pop()
        return shorter_lengths

    def _triple(self, total: int) -> Counter[int] | None:
        if total not in self._triples:
            self._triples[total] = self._between(
                total - 2 * self.lengths[-1], total // 3
            )
        candidates = self._triples[total]
        while candidates:
            first = candidates[-1]
            remainder = total - candidates[-1]
            for second in reversed(
                self._shorter_of_pairs(remainder) if self.counts[first] else []
            ):
                if self.supply(triple := Counter([first, second, remainder - second])):
                    return triple
            candidates.pop()
        return None

    def _between(self, low: int, high: int) -> list[int]:
        return self.lengths[
            bisect_left(self.lengths, low) : bisect_right(self.lengths, high)
        ]


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Plan layouts for ``counts[n]`` pieces of each length ``n``, using exact fit then best fit.

    The last exact fits can consume short pieces needed to pack the residual. They are rolled back
    when that reduces the sequence count, so the plan is never worse than best fit alone.
    """
    inventory = PieceInventory(counts)
    layouts = []
    residual = Counter()
    while inventory.lengths:
        pieces, gap = _fill_sequence(inventory, capacity)
        repeats = inventory.supply(pieces)
        inventory.take(pieces, repeats)
        if gap:
            residual.update(
                {length: count * (1 + repeats) for length, count in pieces.items()}
            )
        else:
            layouts.append(Layout(pieces, 1 + repeats, 0))
    lower_bound = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    best_plan = layouts + pack_best_fit(residual, capacity)
    rollback_count = 1
    while layouts and _count_sequences(best_plan) > lower_bound:
        for pieces, sequences, _ in layouts[-rollback_count:]:
            residual.update(
                {length: count * sequences for length, count in pieces.items()}
            )
        layouts = layouts[:-rollback_count]
        rollback_count = 2 * rollback_count
        best_plan = min(
            best_plan, layouts + pack_best_fit(residual, capacity), key=_count_sequences
        )
    return best_plan


def pack_best_fit(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack pieces by best-fit decreasing: longest first, into the fullest sequence with room."""
    by_gap = attrgetter("gap")
    layouts = [Layout(Counter(), sum(counts.values()), capacity)]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit = layouts.pop(bisect_left(layouts, length, key=by_gap))
            per_sequence = min(remaining, best_fit.gap // length)
            n_used = min(best_fit.sequences, remaining // per_sequence)
            pieces = best_fit.pieces + Counter({length: per_sequence})
            insort(
                layouts,
                Layout(pieces, n_used, best_fit.gap - per_sequence * length),
                key=by_gap,
            )
            if n_used < best_fit.sequences:
                insort(
                    layouts,
                    best_fit._replace(sequences=best_fit.sequences - n_used),
                    key=by_gap,
                )
            remaining -= n_used * per_sequence
    return [layout for layout in layouts if layout.pieces]


def _count_sequences(layouts: list[Layout]) -> int:
    return sum(layout.sequences for layout in layouts)


def _fill_sequence(
    inventory: PieceInventory, capacity: int
) -> tuple[Counter[int], int]:
    """Greedily take the longest pieces until the gap can be filled exactly or nothing else fits."""
    pieces, gap = Counter(), capacity
    while length := inventory.longest(gap):
        selected = inventory.complement(gap) if pieces else None
        selected = selected or {
            length: min(inventory.counts[length], max(1, gap // length - 3))
        }
        inventory.take(selected)
        pieces.update(selected)
        gap -= sum(length * count for length, count in selected.items())
    return pieces, gap
