"""Learn the format of strings from examples: probabilistic automata by merging prefix-tree states."""

from __future__ import annotations

import math
from collections import deque

# Character classes: letters and digits that hexadecimal numbers use, other letters, signs.
_CLASSES = {**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"),
            **dict.fromkeys("ABCDEF", "A"), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "G"), **dict.fromkeys("+/=", "+"),
            **dict.fromkeys("_.-", "-")}
_UNSEEN = 1e-4
REFUSED = math.log(_UNSEEN)  # the likelihood of strings that an automaton has no way for


def symbols(text: str) -> str:
    return "".join([_CLASSES.get(c, "?") for c in text])


class Automaton:
    """A deterministic automaton with counts: visits, ends, and arcs by character class."""

    def __init__(self) -> None:
        self.visits, self.ends = [0], [0]
        self.arcs: list[dict[str, int]] = [{}]
        self.taken: list[dict[str, int]] = [{}]

    def _add(self, text: str) -> None:
        state = 0
        self.visits[0] += 1
        for c in symbols(text):
            self.taken[state][c] = self.taken[state].get(c, 0) + 1
            if c not in self.arcs[state]:
                self.arcs[state][c] = len(self.visits)
                self.visits.append(0)
                self.ends.append(0)
                self.arcs.append({})
                self.taken.append({})
            state = self.arcs[state][c]
            self.visits[state] += 1
        self.ends[state] += 1

    def _compatible(self, a: int, b: int, bound: float) -> bool:
        """Whether the strings seen after two states may come from one distribution (Hoeffding's bound)."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = self.visits[a], self.visits[b]
            if not n or not m:
                continue
            room = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > room:
                return False
            for c in self.taken[a].keys() | self.taken[b].keys():
                if abs(self.taken[a].get(c, 0) / n - self.taken[b].get(c, 0) / m) > room:
                    return False
                if c in self.arcs[a] and c in self.arcs[b] and room < 1:
                    waiting.append((self.arcs[a][c], self.arcs[b][c]))
        return True

    def _merge(self, parent: int, symbol: str, into: int) -> None:
        """Point an arc at `into` and fold the subtree it led to into the states from there."""
        waiting = [(into, self.arcs[parent][symbol])]
        self.arcs[parent][symbol] = into
        while waiting:
            a, b = waiting.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for c, n in self.taken[b].items():
                self.taken[a][c] = self.taken[a].get(c, 0) + n
            for c, target in self.arcs[b].items():
                if c in self.arcs[a]:
                    waiting.append((self.arcs[a][c], target))
                else:
                    self.arcs[a][c] = target

    @classmethod
    def learn(cls, examples: list[str], confidence: float = 0.05) -> "Automaton":
        """Build the prefix tree of `examples` and merge every state into the first kept one it agrees with."""
        self, bound = cls(), math.sqrt(0.5 * math.log(2 / confidence))
        for text in examples:
            self._add(text)
        kept, waiting = [0], deque((0, c) for c in sorted(self.arcs[0]))
        while waiting:
            parent, symbol = waiting.popleft()
            state = self.arcs[parent][symbol]
            if state in kept:
                continue
            into = next((k for k in kept if self._compatible(k, state, bound)), None)
            if into is None:
                kept.append(state)
                waiting.extend((state, c) for c in sorted(self.arcs[state]))
            else:
                self._merge(parent, symbol, into)
                waiting.extend((k, c) for k in kept for c in sorted(self.arcs[k]) if self.arcs[k][c] not in kept and (k, c) not in waiting)
        return self._only(kept)

    def _only(self, kept: list[int]) -> "Automaton":
        small, number = Automaton(), {s: k for k, s in enumerate(kept)}
        small.visits, small.ends = [self.visits[s] for s in kept], [self.ends[s] for s in kept]
        small.taken = [self.taken[s] for s in kept]
        small.arcs = [{c: number[t] for c, t in self.arcs[s].items()} for s in kept]
        return small

    def likelihood(self, text: str) -> float:
        """Mean log-probability of a string's character classes and of its end."""
        state, total = 0, 0.0
        for c in symbols(text):
            if c not in self.arcs[state]:
                return REFUSED
            total += math.log(self.taken[state][c] / self.visits[state])
            state = self.arcs[state][c]
        total += math.log(max(self.ends[state] / self.visits[state], _UNSEEN))
        return total / (len(text) + 1)
