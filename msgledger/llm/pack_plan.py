"""Which document ends share a sequence, planned from the histogram of their lengths alone.

The plan works on packing patterns: a pattern stands for ``count`` sequences filled alike, and each
of its slots takes a run of equally long ends, named by their ranks. Its size depends on the
number of distinct lengths, never on the number of documents.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field, replace

#: Room, as a share of a sequence, that may stay empty in a pattern.
PADDING = 0.01


@dataclass(frozen=True)
class Slot:
    """Ends of ``length`` tokens from rank ``first`` on."""

    length: int
    first: int


@dataclass
class Pattern:
    count: int
    slots: list[Slot] = field(default_factory=list)

    @property
    def used(self) -> int:
        return sum(slot.length for slot in self.slots)

    def split(self, count: int) -> tuple[Pattern, Pattern | None]:
        """The first ``count`` sequences, and the others."""
        if count == self.count:
            return self, None
        later = [replace(slot, first=slot.first + count) for slot in self.slots]
        return Pattern(count, list(self.slots)), Pattern(self.count - count, later)


@dataclass(frozen=True)
class Run:
    """``count`` ends of ``length`` tokens from rank ``first`` on: one at token ``at``, each other ``step`` further."""

    length: int
    first: int
    count: int
    at: int
    step: int


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Ends go longest first, each into the emptiest sequence if it has room, else into a new one."""
    waiting: dict[int, list[Pattern]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            used = min(waiting, default=capacity)
            if used + length <= capacity:
                pattern = waiting[used].pop()
                pattern, rest = pattern.split(min(left, pattern.count))
                if rest:
                    waiting[used].append(rest)
                elif not waiting[used]:
                    del waiting[used]
            else:
                pattern = Pattern(left)
            pattern.slots.append(Slot(length, rank))
            rank, left = rank + pattern.count, left - pattern.count
            waiting[pattern.used].append(pattern)
    return [pattern for patterns in waiting.values() for pattern in patterns]


def plan(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Where every end goes, in tokens from the start of the first sequence.

    Ends of patterns that leave much room, as many ends of one awkward length do, are laid end to end instead,
    and cut where a sequence is full.
    """
    runs, at, loose = [], 0, []
    for pattern in shortest_pack_first(histogram, capacity):
        if capacity - pattern.used > PADDING * capacity:
            loose += [(slot, pattern.count) for slot in pattern.slots]
            continue
        offset = 0
        for slot in pattern.slots:
            runs.append(Run(slot.length, slot.first, pattern.count, at + offset, capacity))
            offset += slot.length
        at += pattern.count * capacity
    for slot, count in loose:
        runs.append(Run(slot.length, slot.first, count, at, slot.length))
        at += count * slot.length
    return runs
