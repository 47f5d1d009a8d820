"""A suffix automaton for substring matching and greedy parsing against a reference text."""

from typing import NamedTuple, Self

import numpy as np

# Pads a lane after the end of its text. Must not occur in any input text.
PADDING = 0


class SuffixAutomaton(NamedTuple):
    """An automaton stored as its transitions, fewer than three per byte. The initial state is 0."""

    text_length: int
    source: np.ndarray
    byte: np.ndarray
    target: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> Self:
        """Build the automaton for a non-empty text, one byte at a time, in linear time."""
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0

        def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
            transitions.append(outgoing)
            suffix_links.append(suffix_link)
            max_lengths.append(length)
            return len(transitions) - 1

        for byte in text:
            state, last = last, add_state({}, 0, max_lengths[last] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            next_state = suffix_links[last] = transitions[state][byte]
            if max_lengths[next_state] > max_lengths[state] + 1:
                clone = add_state(
                    transitions[next_state].copy(),
                    suffix_links[next_state],
                    max_lengths[state] + 1,
                )
                suffix_links[next_state] = suffix_links[last] = clone
                while state >= 0 and transitions[state][byte] == next_state:
                    transitions[state][byte] = clone
                    state = suffix_links[state]

        edges = (
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        )
        source, byte, target = np.fromiter(edges, (np.int32, 3)).T
        return cls(len(text), source.copy(), byte.astype(np.uint8), target.copy())

    @property
    def alphabet(self) -> np.ndarray:
        return self.byte[self.source == 0]

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each column of ``lanes``.

        A byte absent from the reference text counts as one phrase. Parsing is vectorized across lanes.
        """
        table, byte_to_column, initial_entry = self._parsing_table()
        entries = np.full(lanes.shape[1], initial_entry, np.int32)
        phrase_counts = np.zeros_like(entries)
        for row in lanes:
            entries = table.take((entries >> 1) + byte_to_column.take(row))
            phrase_counts += entries & 1
        return phrase_counts

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Build a dense state-by-byte transition table, so that each step is a single lookup.

        Each entry is twice the offset of the next state's row, plus one if the match could not be
        extended and a new phrase started. The last row is an extra state in which nothing matches.
        """
        alphabet = self.alphabet
        no_match_state = int(self.target.max()) + 1
        width = len(alphabet) + 2
        byte_to_column = np.full(256, width - 2, np.intp)
        byte_to_column[alphabet] = np.arange(len(alphabet))
        byte_to_column[PADDING] = width - 1

        table = np.empty((no_match_state + 1, width), np.int32)
        restart_entries = (
            np.append(self.target[self.source == 0], no_match_state) * 2 * width + 1
        )
        table[:] = np.append(restart_entries, no_match_state * 2 * width)
        table[self.source, byte_to_column[self.byte]] = self.target * 2 * width
        return table.ravel(), byte_to_column, no_match_state * 2 * width
