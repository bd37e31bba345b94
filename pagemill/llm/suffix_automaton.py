"""Find runs (maximal repetitions) using a suffix automaton with a link-cut tree of suffix links.

Each state represents the substrings that share a set of end positions, and its *colour* is the
latest of those positions. Appending a symbol assigns the newest colour to the whole path from the
new state to the root. This is the link-cut tree *access* operation, where each preferred path is a
segment of one colour, so a sequence of length n recolours O(n log n) segments in total.

When an access enters a segment of colour ``prev_end`` at a state of length ``suffix_length``, the
current sequence and its prefix up to ``prev_end`` have a longest common suffix of exactly that
length. If the two end positions are at most ``suffix_length`` apart, the sequence ends in a square
(tandem repeat) whose smallest period is the distance between them.
"""

from collections.abc import Hashable, Iterable, Iterator

# State 0 is the null sentinel for all links.
_ROOT = 1


def find_runs(symbols: Iterable[Hashable]) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each maximal run of two or more periods."""
    automaton, run_ends = _SuffixAutomaton(), {}
    for end, symbol in enumerate(symbols, start=1):
        for prev_end, suffix_length in automaton.append(symbol):
            if end - prev_end <= suffix_length:
                # Each symbol that extends a run completes another square with the same run start.
                run_ends[prev_end - suffix_length, end - prev_end] = end
    return [
        (start, end - start, period)
        for (start, period), end in sorted(run_ends.items())
    ]


class _SuffixAutomaton:
    def __init__(self) -> None:
        self.length = [0, 0]
        self.link = [0, 0]
        self.moves = [{}, {}]
        self.last = _ROOT
        # One splay tree per segment, ordered by depth. Its root stores the colour, and the root's
        # ``up`` is the path-parent pointer.
        self.left = [0, 0]
        self.right = [0, 0]
        self.up = [0, 0]
        self.colour = [0, 0]

    def append(self, symbol: Hashable) -> Iterator[tuple[int, int]]:
        """Append a symbol and yield each recoloured segment's old colour and entry state length."""
        length = self.length
        link = self.link
        transitions = self.moves
        state = self.last
        new_state = self._add_state(length[self.last] + 1, {})
        while state and symbol not in transitions[state]:
            transitions[state][symbol] = new_state
            state = link[state]
        target = transitions[state][symbol] if state else _ROOT
        if state and length[target] > length[state] + 1:
            clone = self._add_state(length[state] + 1, transitions[target].copy())
            self._insert_above(target, clone)
            while transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = link[state]
            target = clone
        link[new_state], self.up[new_state], self.last = target, target, new_state
        return self._access(new_state)

    def _add_state(self, length: int, transitions: dict) -> int:
        self.length.append(length)
        self.moves.append(transitions)
        for state_array in (self.link, self.left, self.right, self.up, self.colour):
            state_array.append(0)
        return len(self.moves) - 1

    def _insert_above(self, state: int, clone: int) -> None:
        """Insert ``clone`` above ``state`` in the same segment, since they share end positions."""
        left, up = self.left, self.up
        self.link[clone], self.link[state] = self.link[state], clone
        self._splay(state)
        left[clone], up[left[state]] = left[state], clone
        left[state], up[clone] = clone, state

    def _access(self, new_state: int) -> Iterator[tuple[int, int]]:
        right = self.right
        colour = self.colour
        child = new_state
        while state := self.up[child]:
            self._splay(state)
            yield colour[state], self.length[state]
            # The deeper part of the segment is detached and keeps the old colour.
            colour[right[state]] = colour[state]
            right[state], child = child, state
        colour[child] = self.length[new_state]

    def _splay(self, state: int) -> None:
        left, right, up = self.left, self.right, self.up
        while left[parent := up[state]] == state or right[parent] == state:
            grandparent = up[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                is_zig_zig = (left[grandparent] == parent) == (left[parent] == state)
                self._rotate(parent if is_zig_zig else state)
            self._rotate(state)

    def _rotate(self, state: int) -> None:
        left, right, up = self.left, self.right, self.up
        parent = up[state]
        grandparent = up[parent]
        if left[grandparent] == parent:
            left[grandparent] = state
        elif right[grandparent] == parent:
            right[grandparent] = state
        else:
            self.colour[state] = self.colour[parent]
        same_side, opposite_side = (
            (left, right) if left[parent] == state else (right, left)
        )
        same_side[parent], up[opposite_side[state]] = opposite_side[state], parent
        opposite_side[state], up[parent], up[state] = parent, state, grandparent
