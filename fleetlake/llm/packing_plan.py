"""Packs counts of lengths into as few sequences as possible.

Linear grouping: large lengths, in groups of equal size, are rounded up to the
largest of their group, which leaves few sizes. Configurations of these sizes
are filled as full as they get and used as often as the counts allow. Actual
lengths then take the places of the rounded ones, and small lengths go where
they fit best. All of this works on how many documents have a length, so its
cost depends on the capacity and not on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

#: Number of rounded sizes, and the share of the capacity up to which lengths are small.
GROUPS, SMALL = 256, 1 / 8

#: So many sequences, each holding these lengths.
Run = tuple[int, tuple[int, ...]]


def grouped(counts: Mapping[int, int], groups: int) -> list[list[list[int]]]:
    """Lengths from the largest in `groups` groups of equal size; each a list of [length, count]."""
    share = -(-sum(counts.values()) // groups) if counts else 1
    out: list[list[list[int]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append([])
                room = share
            taken = min(left, room)
            out[-1].append([length, taken])
            left, room = left - taken, room - taken
    return out


def configurations(sizes: list[int], counts: list[int], capacity: int) -> Iterator[tuple[int, dict[int, int]]]:
    """How often to use which sizes together: (times, {place of the size: copies}).

    Each configuration holds the largest size that is left, and what fills the rest best.
    """
    left = list(counts)
    every = (1 << capacity + 1) - 1
    for largest in range(len(sizes)):
        while left[largest]:
            room = capacity - sizes[largest]
            usable = [i for i in range(largest, len(sizes)) if sizes[i] <= room and left[i] > (i == largest)]
            sums, reach = [1], 1
            for i in usable:
                for _ in range(min(room // sizes[i], left[i] - (i == largest))):
                    reach |= reach << sizes[i] & every
                sums.append(reach)
            total = (reach & (1 << room + 1) - 1).bit_length() - 1
            chosen = Counter({largest: 1})
            for place in range(len(usable) - 1, -1, -1):
                while not sums[place] >> total & 1:
                    total -= sizes[usable[place]]
                    chosen[usable[place]] += 1
            times = min(left[i] // copies for i, copies in chosen.items())
            for i, copies in chosen.items():
                left[i] -= times * copies
            yield times, dict(chosen)


def _take(group: list[list[int]], count: int) -> list[list[int]]:
    """The next `count` lengths of a group."""
    taken = []
    while count:
        length, there = group[0]
        used = min(there, count)
        taken.append([length, used])
        count -= used
        group[0][1] -= used
        if not group[0][1]:
            group.pop(0)
    return taken


def _side_by_side(slots: list[list[list[int]]]) -> Iterator[Run]:
    """Slots that hold equally many lengths, as runs of equal sequences."""
    while slots[0]:
        times = min(slot[0][1] for slot in slots)
        yield times, tuple(slot[0][0] for slot in slots)
        for slot in slots:
            slot[0][1] -= times
            if not slot[0][1]:
                slot.pop(0)


def plan_sequences(counts: Mapping[int, int], capacity: int, groups: int = GROUPS) -> list[Run]:
    """Runs of equal sequences that hold every length of `counts` (1 to `capacity`) as often as it occurs."""
    small = int(capacity * SMALL)
    large = grouped({length: n for length, n in counts.items() if length > small and n}, groups)
    sizes = [group[0][0] for group in large]
    open_runs: dict[int, list[Run]] = {}

    def put(run: Run) -> None:
        if run[0]:
            open_runs.setdefault(capacity - sum(run[1]), []).append(run)

    for times, chosen in configurations(sizes, [sum(n for _, n in group) for group in large], capacity):
        for run in _side_by_side([_take(large[i], times) for i, copies in chosen.items() for _ in range(copies)]):
            put(run)
    for length in sorted((length for length, n in counts.items() if length <= small and n), reverse=True):
        left = counts[length]
        while left:
            room = min((room for room, runs in open_runs.items() if room >= length and runs), default=None)
            times, lengths = open_runs[room].pop() if room is not None else (left, ())
            each = (capacity if room is None else room) // length
            full = min(times, left // each)
            put((full, lengths + (length,) * each))
            left -= full * each
            if full < times and left:
                put((1, lengths + (length,) * min(left, each)))
                left -= min(left, each)
                full += 1
            if room is not None:
                put((times - full, lengths))
    return [run for runs in open_runs.values() for run in runs]
