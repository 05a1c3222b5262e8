"""A weighted finite-state grammar for scoring abusive clauses.

A cascade of five small transducers processes the word classes of a clause. They are composed into
a single transducer by multiplying their arc weights. A clause's score is the arc-weighted sum of
the strengths of its attack words, multiplied by the weight of the final state.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from functools import reduce

# Input word classes, followed by two symbols that are only emitted by transducers.
SYMBOLS = range(11)
OTHER, INSULT, VIOLENCE, INTENT, TARGET, PERSON, NEGATION, REPORT, CONTRAST = SYMBOLS[
    :-2
]
MENACE, ATTACK = SYMBOLS[-2:]

# English cue words for each closed class. Words are split on apostrophes, so "isn't" yields "t".
CUES = {
    VIOLENCE: "kill murder hurt harm shoot stab strangle choke punch beat burn destroy torture die",
    INTENT: "will ll gonna going shall should must wanna want hope deserve deserves",
    TARGET: "you your yours yourself yourselves u ur ya",
    PERSON: "he him she her they them everyone everybody anyone anybody people",
    NEGATION: "not t never no nobody neither nor hardly cannot dont isnt arent wont",
    REPORT: "said says told wrote writes called claimed claims quoted reported shouted tweeted",
    CONTRAST: "but however yet although",
}

# Seed lexicon of unambiguous English insults. Labelled documents can extend or override it.
SEED_INSULTS = (
    "asshole assholes bastard bastards bitch cretin dimwit dumbass fuckwit halfwit idiot idiots "
    "imbecile imbeciles jackass lowlife moron morons scumbag scumbags shithead"
)

Arc = tuple[Hashable, int, float]


class Transducer:
    """A deterministic transducer over ``SYMBOLS`` with a precomputed transition table.

    States are numbered in discovery order, with 0 as the start state. ``arcs[state][symbol]`` holds
    the next state, the output symbol and the weight.
    """

    def __init__(
        self,
        start: Hashable,
        transition: Callable[[Hashable, int], Arc],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ):
        states, state_ids = [start], {start: 0}
        self.arcs: list[list[Arc]] = []
        for state in states:
            self.arcs.append([])
            for symbol in SYMBOLS:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                self.arcs[-1].append((state_ids[next_state], output, weight))
        self.finals = [final_weight(state) for state in states]

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, using this one's output as the input to ``other``."""

        def transition(state: tuple[int, int], symbol: int) -> Arc:
            left_state, intermediate, left_weight = self.arcs[state[0]][symbol]
            right_state, output, right_weight = other.arcs[state[1]][intermediate]
            return (left_state, right_state), output, left_weight * right_weight

        return Transducer(
            (0, 0),
            transition,
            lambda pair: self.finals[pair[0]] * other.finals[pair[1]],
        )

    def score(self, symbols: Iterable[int], strengths: Iterable[float]) -> float:
        """Return the abuse score of a single clause."""
        state, total = 0, 0.0
        for symbol, strength in zip(symbols, strengths, strict=True):
            state, output, weight = self.arcs[state][symbol]
            if output == ATTACK:
                total += strength * weight
        return total * self.finals[state]


def _build_damping_transducer(cue: int, reach: int, weight: float) -> Transducer:
    """Build a transducer that scales abuse by ``weight`` for ``reach`` words after ``cue``.

    A contrast word such as "but" ends the scope early.
    """

    def transition(remaining: int, symbol: int) -> Arc:
        if symbol == cue:
            return reach, OTHER, 1.0
        damped = remaining > 0 and symbol in (INSULT, VIOLENCE)
        return (
            0 if symbol == CONTRAST else max(remaining - 1, 0),
            symbol,
            weight if damped else 1.0,
        )

    return Transducer(0, transition)


def reported_speech(reach: int = 10, weight: float = 0.25) -> Transducer:
    """Build a transducer that down-weights abuse in reported speech."""
    return _build_damping_transducer(REPORT, reach, weight)


def negation(reach: int = 3, weight: float = 0.2) -> Transducer:
    """Build a transducer that down-weights negated abuse."""
    return _build_damping_transducer(NEGATION, reach, weight)


def threat(reach: int = 4, announced: float = 0.75) -> Transducer:
    """Build a transducer that tags violent verbs shortly after an intent word as ``MENACE``."""

    def transition(remaining: int, symbol: int) -> Arc:
        if symbol == INTENT:
            return reach, OTHER, 1.0
        if symbol == VIOLENCE:
            return remaining, MENACE if remaining else OTHER, announced
        return max(remaining - 1, 0), symbol, 1.0

    return Transducer(0, transition)


def insult(stacked: float = 1.5) -> Transducer:
    """Build a transducer that tags insults as ``ATTACK`` and up-weights consecutive ones."""

    def transition(after_insult: bool, symbol: int) -> Arc:
        if symbol == INSULT:
            return True, ATTACK, stacked if after_insult else 1.0
        return False, symbol, 1.0

    return Transducer(False, transition)


def target(addressed: float = 2.0) -> Transducer:
    """Build a transducer that weights a clause according to whom it targets.

    Threats only count if the clause refers to a person, and an insult counts as such a reference.
    Direct address up-weights every attack. The state is the clause's running weight.
    """
    weights = {TARGET: addressed, PERSON: 1.0, ATTACK: 1.0}

    def transition(weight: float, symbol: int) -> Arc:
        return (
            max(weight, weights.get(symbol, 0.0)),
            ATTACK if symbol == MENACE else symbol,
            1.0,
        )

    return Transducer(0.0, transition, lambda weight: weight)


def build_abuse_grammar() -> Transducer:
    """Compose all five transducers into one."""
    return reduce(
        Transducer.then, [reported_speech(), negation(), threat(), insult(), target()]
    )
