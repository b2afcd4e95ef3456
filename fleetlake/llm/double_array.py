"""Double-array tries over sequences of small numbers.

Two arrays hold the whole trie: from state s, number c leads to state
BASE[s] + c if CHECK of that state is s. Numbers should be dense and given out
by first use, so that the children of a state mostly are neighbours.
"""

from __future__ import annotations

from array import array

#: Places tried for a state's children before they go behind all others.
TRIED = 32
FREE = -1


class DoubleArray:
    """The trie of sorted, distinct sequences; state 0 is the empty prefix.

    `states` lists all states, each before those below it.
    """

    def __init__(self, sequences: list[list[int]]):
        self.base, self.check, self.states = array("q", [0]), array("q", [0]), [0]
        self._first_free = 1
        todo = [(0, 0, 0, len(sequences))] if sequences else []
        while todo:
            state, depth, begin, end = todo.pop()
            if len(sequences[begin]) == depth:
                begin += 1
            branches = []
            for at in range(begin, end):
                number = sequences[at][depth]
                if not branches or branches[-1][0] != number:
                    branches.append((number, at))
            if branches:
                self._place(state, [number for number, _ in branches])
                ends = [at for _, at in branches[1:]] + [end]
                for (number, at), stop in zip(branches, ends, strict=True):
                    child = self.base[state] + number
                    self.states.append(child)
                    todo.append((child, depth + 1, at, stop))

    def _place(self, state: int, numbers: list[int]) -> None:
        """Finds free places for the children of a state."""
        check, least = self.check, min(numbers)
        at = self._first_free
        for _ in range(TRIED):
            base = at - least
            if all(base + n >= len(check) or check[base + n] == FREE for n in numbers):
                break
            at += 1
        else:
            base = len(check) - least
        longer = base + max(numbers) + 1 - len(check)
        if longer > 0:
            check.extend([FREE] * longer)
            self.base.extend([0] * longer)
        self.base[state] = base
        for number in numbers:
            check[base + number] = state
        while self._first_free < len(check) and check[self._first_free] != FREE:
            self._first_free += 1

    def step(self, state: int, number: int) -> int | None:
        """The state that a number leads to, if any."""
        child = self.base[state] + number
        return child if 0 < child < len(self.check) and self.check[child] == state else None

    def walk(self, sequence: list[int]) -> list[int]:
        """The states of all prefixes of a sequence that the trie holds, the empty one included."""
        found = [0]
        for number in sequence:
            state = self.step(found[-1], number)
            if state is None:
                break
            found.append(state)
        return found
