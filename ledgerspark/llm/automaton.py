"""A word-level generalized suffix automaton for matching the n-grams of a set of items."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognizes every contiguous word sequence in any item (Blumer et al., 1985), in space linear in the input size.

    Each state represents the sequences with the same end positions. The longest has ``lengths[state]`` words, and
    the suffix link ``links[state]`` points to the state of their longest suffix that also ends at other positions.
    """

    def __init__(
        self, items: Sequence[tuple[str | None, Sequence[bytes]]], ngram_size: int
    ):
        self.vocabulary: dict[bytes, int] = {}
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        encoded = [
            [self.vocabulary.setdefault(word, len(self.vocabulary)) for word in words]
            for _, words in items
        ]
        for word_ids in encoded:
            state = 0
            for word_id in word_ids:
                state = self._extend(state, word_id)

        self.shortest_window = min(
            [ngram_size, *(len(word_ids) for word_ids in encoded if word_ids)]
        )
        # N-grams are keyed by (state, size). ``endings`` lists those that are suffixes of a state's longest sequence.
        self.items_of: dict[tuple[int, int], set[str | None]] = {}
        for (name, _), word_ids in zip(items, encoded):
            for ngram_key in self._windows(word_ids, min(ngram_size, len(word_ids))):
                self.items_of.setdefault(ngram_key, set()).add(name)
        self.endings: list[tuple] = [()] * len(self.moves)
        for ngram_key in self.items_of:
            self.endings[ngram_key[0]] += (ngram_key,)
        for state in sorted(range(1, len(self.moves)), key=self.lengths.__getitem__):
            self.endings[state] += self.endings[self.links[state]]

    def matches(
        self, word_ids: Iterable[int]
    ) -> Iterator[tuple[int, int, tuple[int, int]]]:
        """Yield (exclusive end offset, longest match length at that offset, n-gram key) for each n-gram occurrence."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        endings = self.endings
        state = length = 0
        for end, word_id in enumerate(word_ids, 1):
            while state and word_id not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word_id, 0)
            length = length + 1 if state else 0
            if length >= self.shortest_window:
                yield from (
                    (end, length, ngram_key)
                    for ngram_key in endings[state]
                    if ngram_key[1] <= length
                )

    def _windows(
        self, word_ids: list[int], ngram_size: int
    ) -> Iterator[tuple[int, int]]:
        state = 0
        for end, word_id in enumerate(word_ids, 1):
            state = self.moves[state][word_id]
            while self.lengths[self.links[state]] >= ngram_size:
                state = self.links[state]
            if end >= ngram_size:
                yield state, ngram_size

    def _extend(self, state: int, word_id: int) -> int:
        if word_id in self.moves[state]:
            return self._follow_exactly(state, word_id)
        new_state = self._add(self.lengths[state] + 1, 0, {})
        while state >= 0 and word_id not in self.moves[state]:
            self.moves[state][word_id] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._follow_exactly(state, word_id)
        return new_state

    def _follow_exactly(self, state: int, word_id: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word_id``, cloning a state if needed."""
        target = self.moves[state][word_id]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self.links[target] = self._add(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        while state >= 0 and self.moves[state].get(word_id) == target:
            self.moves[state][word_id] = clone
            state = self.links[state]
        return clone

    def _add(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1
