"""Probabilistic automata inferred from example strings.

Examples build a prefix tree that counts how often each state is passed,
left and ended in.  States whose futures do not differ significantly are
then merged (Hoeffding's bound, as in the Alergia algorithm), which turns
the tree into a small automaton that also accepts unseen strings of the
same format.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

#: Characters that formats treat alike, and how many there are of each.
CLASSES = {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz",
           "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}
SYMBOL = {c: name for name, members in CLASSES.items() for c in members}
SIZE = {name: len(members) for name, members in CLASSES.items()}

#: Characters of an example that are learned; formats repeat long before.
LEARNED_LENGTH = 64
#: Probability of a step that no example took.
UNSEEN = 1e-4


def symbols(text: str) -> str:
    """The class of each character; characters outside the classes stand for themselves."""
    return "".join(SYMBOL.get(c, c) for c in text)


class Automaton:
    """States with counts: ``passed``, ``ended``, and ``steps[symbol] = [count, next state]``."""

    def __init__(self, examples: Iterable[str], confidence: float = 0.05) -> None:
        self.passed, self.ended, self.steps = [0], [0], [{}]
        for example in examples:
            self._add(symbols(example[:LEARNED_LENGTH]))
        self._slack = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_all()

    def _add(self, word: str) -> None:
        state = 0
        self.passed[0] += 1
        for s in word:
            if s not in self.steps[state]:
                self.steps[state][s] = [0, len(self.passed)]
                self.passed.append(0)
                self.ended.append(0)
                self.steps.append({})
            step = self.steps[state][s]
            step[0] += 1
            state = step[1]
            self.passed[state] += 1
        self.ended[state] += 1

    def _differ(self, count_a: int, all_a: int, count_b: int, all_b: int) -> bool:
        bound = self._slack * (1 / math.sqrt(all_a) + 1 / math.sqrt(all_b))
        return abs(count_a / all_a - count_b / all_b) > bound

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states, and all that follow them, may be the same."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            all_a, all_b = self.passed[a], self.passed[b]
            if self._differ(self.ended[a], all_a, self.ended[b], all_b):
                return False
            for s in self.steps[a].keys() | self.steps[b].keys():
                to_a, to_b = self.steps[a].get(s, (0, None)), self.steps[b].get(s, (0, None))
                if self._differ(to_a[0], all_a, to_b[0], all_b):
                    return False
                if to_a[1] is not None and to_b[1] is not None:
                    pairs.append((to_a[1], to_b[1]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the subtree at ``b`` to ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for s, (count, to) in self.steps[b].items():
                if s in self.steps[a]:
                    self.steps[a][s][0] += count
                    pairs.append((self.steps[a][s][1], to))
                else:
                    self.steps[a][s] = [count, to]

    def _merge_all(self) -> None:
        """Go through the tree from the root; merge each state into an earlier one or keep it."""
        kept, queue = [0], [(0, s) for s in sorted(self.steps[0])]
        while queue:
            state, s = queue.pop(0)
            new = self.steps[state][s][1]
            if new in kept:
                continue
            same = next((k for k in kept if self._compatible(k, new)), None)
            if same is None:
                kept.append(new)
                queue += [(new, t) for t in sorted(self.steps[new])]
            else:
                self.steps[state][s][1] = same
                self._fold(same, new)
                # Folding may have given kept states new ways out of them.
                queue += [(k, t) for k in kept for t in sorted(self.steps[k])
                          if self.steps[k][t][1] not in kept and (k, t) not in queue]

    def log_likelihood(self, text: str) -> float:
        """Mean natural logarithm of the probability per character of ``text``."""
        state, total = 0, 0.0
        for s in symbols(text):
            step = self.steps[state].get(s)
            if step is None:
                total += math.log(UNSEEN)
                state = 0
            else:
                total += math.log(step[0] / self.passed[state] / SIZE.get(s, 1))
                state = step[1]
        return total / max(1, len(text))
