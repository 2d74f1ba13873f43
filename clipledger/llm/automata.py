"""Acyclic automata that hold phrases with counts: one small, sorted, mergeable value per shard."""

from __future__ import annotations

import heapq
import marshal
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

Phrase = tuple[bytes, ...]


class CountAutomaton:
    """A map from phrases to counts as an acyclic automaton.

    Arcs carry words, and a state the count of the phrase that ends in it, or 0.
    States are tuples ``(count, word, target, word, target, ...)``; the last
    state is the start.  Equal states are stored once, so phrases share their
    beginnings and their equal ends.
    """

    def __init__(self, states: list[tuple]):
        self.states = states

    @classmethod
    def build(cls, entries: Iterable[tuple[Phrase, int]]) -> CountAutomaton:
        """From distinct phrases in ascending order.

        Only the states along the last phrase are open; those that the next
        phrase leaves are finished and never change again.
        """
        states: list[tuple] = []
        known: dict[tuple, int] = {}
        open_states: list[list] = [[0]]
        last: Phrase = ()

        def close(depth: int) -> None:
            while len(open_states) > depth + 1:
                state = tuple(open_states.pop())
                if state not in known:
                    known[state] = len(states)
                    states.append(state)
                open_states[-1] += (last[len(open_states) - 1], known[state])

        for phrase, count in entries:
            shared = 0
            while shared < min(len(last), len(phrase)) and last[shared] == phrase[shared]:
                shared += 1
            close(shared)
            open_states += [[0] for _ in phrase[shared:]]
            open_states[-1][0] = count
            last = phrase
        close(0)
        return cls([*states, tuple(open_states[0])])

    def items(self) -> Iterator[tuple[Phrase, int]]:
        """All phrases with their counts, in ascending order."""
        waiting: list[tuple[Phrase, int]] = [((), len(self.states) - 1)]
        while waiting:
            phrase, at = waiting.pop()
            state = self.states[at]
            if state[0]:
                yield phrase, state[0]
            waiting += [((*phrase, state[i]), state[i + 1]) for i in range(len(state) - 2, 0, -2)]

    @classmethod
    def union(cls, automata: list[CountAutomaton], least: int = 1) -> CountAutomaton:
        """All phrases of the automata with their counts summed, where these reach ``least``."""
        merged = heapq.merge(*[a.items() for a in automata])
        summed = ((phrase, sum(map(itemgetter(1), same))) for phrase, same in groupby(merged, itemgetter(0)))
        return cls.build((phrase, count) for phrase, count in summed if count >= least)

    def compose(self, asked: CountAutomaton) -> CountAutomaton:
        """The phrases that ``asked`` holds too, with the counts they have here."""
        def both() -> Iterator[tuple[Phrase, int]]:
            waiting: list[tuple[Phrase, int, int]] = [((), len(self.states) - 1, len(asked.states) - 1)]
            while waiting:
                phrase, at, asked_at = waiting.pop()
                state, other = self.states[at], asked.states[asked_at]
                if state[0] and other[0]:
                    yield phrase, state[0]
                arcs = dict(zip(state[1::2], state[2::2], strict=True))
                waiting += [((*phrase, other[i]), arcs[other[i]], other[i + 1])
                            for i in range(len(other) - 2, 0, -2) if other[i] in arcs]
        return CountAutomaton.build(both())

    def packed(self) -> bytes:
        return marshal.dumps(self.states)

    @classmethod
    def unpacked(cls, value: bytes) -> CountAutomaton:
        return cls(marshal.loads(value))
