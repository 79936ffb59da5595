"""A generalised suffix automaton over words (Blumer et al., 1985) that matches n-gram windows of many items at once."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

ROOT = 0


@dataclass
class WordAutomaton:
    """Accepts every word n-gram of every item. Each state represents the n-grams that share the same end positions."""

    window: int
    shortest_window: int
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    moves: list[dict[int, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    # Map each window state to (window length, item ids), and every state to its nearest window state via suffix links.
    windows: dict[int, tuple[int, set]] = field(default_factory=dict)
    nearest_window: list[int] = field(default_factory=list)

    @classmethod
    def build(
        cls, items: Iterable[tuple[Hashable, Sequence[bytes]]], window_size: int
    ) -> "WordAutomaton":
        """Build from (item id, words) pairs. A non-empty item shorter than `window_size` counts as a single window."""
        automaton = cls(window_size, window_size)
        vocab = automaton.vocabulary
        encoded = [
            (item_id, [vocab.setdefault(word, len(vocab)) for word in words])
            for item_id, words in items
            if words
        ]
        for _, tokens in encoded:
            state = ROOT
            for token in tokens:
                state = automaton._extend(state, token)
        for item_id, tokens in encoded:
            automaton._mark_windows(item_id, tokens)
        nearest = automaton.nearest_window = [ROOT] * len(automaton.links)
        for state in sorted(range(1, len(nearest)), key=automaton.lengths.__getitem__):
            nearest[state] = (
                state if state in automaton.windows else nearest[automaton.links[state]]
            )
        return automaton

    def walk(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each token, yield the state and length of the longest input suffix that occurs in any item."""
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        state = match_length = ROOT
        for token in tokens:
            while token not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state][token]
            match_length = match_length + 1
            yield state, match_length

    def windows_ending(self, state: int, match_length: int) -> Iterator[int]:
        """Yield the states of all windows that are suffixes of a match."""
        state = self.nearest_window[state]
        while state != ROOT:
            if self.windows[state][0] <= match_length:
                yield state
            state = self.nearest_window[self.links[state]]

    def _mark_windows(self, item_id: Hashable, tokens: Sequence[int]) -> None:
        length = min(self.window, len(tokens))
        self.shortest_window = min(self.shortest_window, length)
        state = ROOT
        for tokens_read, token in enumerate(tokens, 1):
            state = self.moves[state][token]
            while self.lengths[self.links[state]] >= length:
                state = self.links[state]
            if tokens_read >= length:
                self.windows.setdefault(state, (length, set()))[1].add(item_id)

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._direct_successor(last, token)
        new_state = self._add_state(self.lengths[last] + 1, ROOT, {})
        while last >= ROOT and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.links[last]
        if last >= ROOT:
            self.links[new_state] = self._direct_successor(last, token)
        return new_state

    def _direct_successor(self, state: int, token: int) -> int:
        """Return the state whose longest n-gram is that of `state` plus `token`, cloning the target state if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= ROOT and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.links) - 1
