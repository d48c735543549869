"""A weighted finite-state grammar of abusive clauses.

Words become symbols: I insult, H threat, T target, N negation, R reported
speech, O any other word, | the end of a clause. Three small transducers are
composed into one table: the first marks insults and threats in the scope of a
negation (n), the second those in reported speech (r), the third names the
pattern of each clause.
"""

from __future__ import annotations

from collections.abc import Callable

PATTERNS = ["aimed insult", "insult", "threat", "reported", "negated"]
SYMBOLS = "OIHTNR|"
SCOPE = 3  # words after a negation that it governs
#: Words with a fixed meaning in English, German, French and Spanish. Insults are learned from labels.
TARGETS = "you your he she they them his her their du dich ihr sie er tu toi vous il elle ils tú usted él ella ellos".split()
THREATS = "kill hurt beat destroy burn stab shoot töten schlagen verletzen tuer frapper brûler matar golpear quemar".split()
NEGATIONS = "not never isn't aren't wasn't don't nicht kein keine nie pas jamais nunca tampoco".split()
REPORTS = "said says wrote called claims quoted sagte schrieb nannte disait écrit dijo escribió llamó".split()

Step = Callable[[object, str], tuple[object, str]]


def _negation(left: int, symbol: str) -> tuple[int, str]:
    if symbol == "|":
        return 0, symbol
    if symbol == "N":
        return SCOPE, "O"
    return max(left - 1, 0), "n" if left and symbol in "IH" else symbol


def _report(inside: bool, symbol: str) -> tuple[bool, str]:
    if symbol == "|":
        return False, symbol
    if symbol == "R":
        return True, "O"
    return inside, "r" if inside and symbol in "IHn" else symbol


def _clause(seen: str, symbol: str) -> tuple[str, str]:
    """Collects what a clause holds; its end gives the pattern's number, or nothing."""
    if symbol != "|":
        return ("".join(sorted({*seen, symbol})) if symbol in "IHTnr" else seen), ""
    for pattern, needs in enumerate(("IT", "I", "HT", "r", "n")):
        if all(x in seen for x in needs):
            return "", str(pattern)
    return "", ""


def compose(first: Step, second: Step) -> Step:
    """A transducer that gives the first one's output to the second."""

    def step(state: tuple, symbol: str) -> tuple[tuple, str]:
        one, middle = first(state[0], symbol)
        two, out = second(state[1], middle)
        return (one, two), out

    return step


def table() -> list[list[tuple[int, int]]]:
    """All reachable states: for each symbol the next state and the pattern found, or -1."""
    step = compose(compose(_negation, _report), _clause)
    states = {((0, False), ""): 0}
    rows: list[list[tuple[int, int]]] = []
    todo = list(states)
    for state in todo:  # grows while it is read
        row = []
        for symbol in SYMBOLS:
            after, out = step(state, symbol)
            if after not in states:
                states[after] = len(states)
                todo.append(after)
            row.append((states[after], int(out) if out else -1))
        rows.append(row)
    return rows


def match(rows: list[list[tuple[int, int]]], symbols: list[int]) -> list[int]:
    """How many clauses of a text follow each pattern."""
    found, state = [0] * len(PATTERNS), 0
    for symbol in symbols:
        state, pattern = rows[state][symbol]
        if pattern >= 0:
            found[pattern] += 1
    return found
