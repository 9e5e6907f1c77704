"""A generalised suffix automaton that accepts every word-level substring of any test item.

Construction is online and takes linear time (Blumer et al., "The Smallest Automaton Recognizing
the Subwords of a Text", 1985). Matching takes an amortised constant number of transitions per word.
The automaton is stored as flat arrays, which can be used directly from a memory-mapped file.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa

_ROOT = 0
_NO_STATE = -1

# Each item's name and word codes.
Items = list[tuple[str, list[int]]]


class Occurrence(NamedTuple):
    """An occurrence of window id ``window`` at ``start:end``, the suffix of a ``matched``-word match."""

    start: int
    end: int
    matched: int
    window: int


class SuffixAutomaton:
    """An array-backed automaton. Each state id represents substrings with the same end positions.

    A state's transitions are stored contiguously, sorted by word code. The windows (n-grams) that
    are suffixes of its substrings form a linked list, which continues into that of its suffix link.
    """

    def __init__(self, arrays: Mapping[str, pa.Array]) -> None:
        self.arrays = arrays

        def get_views(*names: str) -> list[memoryview]:
            return [memoryview(arrays[name].to_numpy()) for name in names]

        self._moves = get_views("first_moves", "move_codes", "move_targets")
        self._states = get_views("links", "lengths")
        self._windows = get_views("first_windows", "window_lengths", "next_windows")

    @classmethod
    def of(
        cls, items: Items, get_window_length: Callable[[int], int]
    ) -> SuffixAutomaton:
        """Build the automaton. ``get_window_length`` maps an item's length to its window length."""
        builder = _AutomatonBuilder()
        for _, codes in items:
            builder.add(codes)
        return cls(builder.states() | builder.windows(items, get_window_length))

    def matches(self, codes: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word, yield the state and the length of the longest suffix found in any item."""
        (offsets, transition_codes, targets), (suffix_links, lengths) = (
            self._moves,
            self._states,
        )
        state = match_length = 0
        for code in codes:
            while True:
                end = offsets[state + 1]
                transition = bisect_left(transition_codes, code, offsets[state], end)
                if transition < end and transition_codes[transition] == code:
                    state = targets[transition]
                    match_length = match_length + 1
                    break
                if state == _ROOT:
                    break
                state = suffix_links[state]
                match_length = lengths[state]
            yield state, match_length

    def occurrences(
        self, codes: Iterable[int], offset: int = 0
    ) -> Iterator[Occurrence]:
        """Yield every window occurrence in ``codes``, numbering word positions from ``offset``."""
        first_windows, lengths, next_windows = self._windows
        for end, (state, match_length) in enumerate(self.matches(codes), offset + 1):
            window_id = first_windows[state]
            while window_id != _NO_STATE:
                if lengths[window_id] <= match_length:
                    yield Occurrence(
                        end - lengths[window_id], end, match_length, window_id
                    )
                window_id = next_windows[window_id]

    def items_with(self, window_ids: Iterable[int]) -> list[str]:
        """Return the names of the items that contain any of the given windows."""
        item_ids = self.arrays["window_items"].take(
            pa.array(set(window_ids), pa.int32())
        )
        return self.arrays["names"].take(item_ids.flatten().unique()).to_pylist()


class _AutomatonBuilder:
    def __init__(self) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links = [_NO_STATE]
        self._lengths = [0]

    def add(self, codes: list[int]) -> None:
        state = _ROOT
        for code in codes:
            state = self._extend(state, code)

    def states(self) -> dict[str, pa.Array]:
        return _to_arrow_arrays(
            first_moves=accumulate(map(len, self._moves), initial=0),
            move_codes=(
                code for transitions in self._moves for code in sorted(transitions)
            ),
            move_targets=(
                transitions[code]
                for transitions in self._moves
                for code in sorted(transitions)
            ),
            links=self._links,
            lengths=self._lengths,
        )

    def windows(
        self, items: Items, get_window_length: Callable[[int], int]
    ) -> dict[str, pa.Array]:
        windows_by_state: dict[int, dict[int, set[int]]] = {}
        for item_id, (_, codes) in enumerate(items):
            state = _ROOT
            length = get_window_length(len(codes))
            for words_read, code in enumerate(codes, 1):
                state = self._moves[state][code]
                while self._lengths[self._links[state]] >= length:
                    state = self._links[state]
                if words_read >= length:
                    windows_by_state.setdefault(state, {}).setdefault(
                        length, set()
                    ).add(item_id)

        head_ids = [_NO_STATE] * len(self._lengths)
        lengths = []
        next_ids = []
        window_items = []
        for state in sorted(range(1, len(head_ids)), key=self._lengths.__getitem__):
            head_ids[state] = head_ids[self._links[state]]
            for length, item_ids in windows_by_state.pop(state, {}).items():
                next_ids.append(head_ids[state])
                head_ids[state] = len(lengths)
                lengths.append(length)
                window_items.append(sorted(item_ids))
        return _to_arrow_arrays(
            first_windows=head_ids, window_lengths=lengths, next_windows=next_ids
        ) | {
            "window_items": pa.array(window_items, pa.list_(pa.int32())),
            "names": pa.array((name for name, _ in items), pa.string()),
        }

    def _extend(self, last: int, code: int) -> int:
        """Extend the longest substring of state ``last`` by ``code`` and return the resulting state."""
        if code in self._moves[last]:
            return self._solid_target(last, code)
        state = self._add_state({}, _ROOT, self._lengths[last] + 1)
        while last >= 0 and code not in self._moves[last]:
            self._moves[last][code] = state
            last = self._links[last]
        if last >= 0:
            self._links[state] = self._solid_target(last, code)
        return state

    def _solid_target(self, source: int, code: int) -> int:
        """Follow a transition, cloning its target if that state also represents longer substrings."""
        target = self._moves[source][code]
        length = self._lengths[source] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while source >= 0 and self._moves[source].get(code) == target:
            self._moves[source][code] = clone
            source = self._links[source]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._lengths) - 1


def _to_arrow_arrays(**columns: Iterable[int]) -> dict[str, pa.Array]:
    return {name: pa.array(values, pa.int32()) for name, values in columns.items()}
