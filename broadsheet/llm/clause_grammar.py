"""A weighted finite-state grammar for scoring abusive clauses.

Words are mapped to symbols. Five small transducers each rewrite the symbols and weight every transition:
two recognise insults and threats and emit ``ABUSE``, and three adjust its weight for targeting,
negation and reported speech. They are composed into a single transducer whose weights are the products
of theirs. A clause's score is the sum of the weights of the transitions that emit ``ABUSE``.
"""

from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

Symbol = IntEnum(
    "Symbol",
    "OTHER INSULT INTENSIFIER INTENT HARM FATE TARGET NEGATION REPORT QUOTE PAUSE STOP LINE ABUSE",
    start=0,
)
CLAUSE_ENDS = (Symbol.PAUSE, Symbol.STOP, Symbol.LINE)
# Sentinel token for a line break.
LINE_BREAK = "\x01"

# Built-in lexicon, in lower case. Words are split on apostrophes, so "t" comes from "isn't" and "ll" from "I'll".
FUNCTION_WORDS = {
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking total utter",
    Symbol.INTENT: "deserve going gonna hope ll must shall should wanna want will",
    Symbol.HARM: "beat choke destroy hurt kill murder punch shoot stab strangle",
    Symbol.FATE: "bleed burn die hang rot suffer",
    Symbol.TARGET: "her him them u ya you your yourself yourselves",
    Symbol.NEGATION: "cannot hardly neither never no nobody nor not t",
    Symbol.REPORT: "according alleged called claimed claims quoted reported said says shouted testified told wrote",
    Symbol.QUOTE: '" “ ” « »',
    Symbol.PAUSE: ", although because but however",
    Symbol.STOP: ". ! ? ;",
    Symbol.LINE: LINE_BREAK,
}

INTENSIFIED = 1.5
BARE_THREAT = 1.5
ANNOUNCED_THREAT = 3.0
TARGETED = 1.5
NEGATED = 0.1
REPORTED = 0.15
NEGATION_SCOPE = 4

Transition = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function mapping (state, symbol) to (next state, output symbol, weight)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Transition]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which takes this transducer's output as its input."""

        def composed_step(states: tuple, symbol: Symbol) -> Transition:
            next_state, intermediate, weight = self.step(states[0], symbol)
            other_next_state, output, other_weight = other.step(states[1], intermediate)
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer((self.start, other.start), composed_step)


@dataclass(frozen=True)
class Grammar:
    """A transition table. ``arcs[state][symbol]`` holds the next state and weight (0 unless the arc emits ``ABUSE``)."""

    arcs: list[list[tuple[int, float]]]

    @classmethod
    def compose(cls, transducers: Sequence[Transducer]) -> "Grammar":
        """Compose ``transducers`` and build the transition table for all reachable states."""
        composed = reduce(Transducer.then, transducers)
        states = [composed.start]
        state_ids = {composed.start: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for symbol in Symbol:
                next_state, output, weight = composed.step(state, symbol)
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                arcs[-1].append(
                    (state_ids[next_state], weight * (output == Symbol.ABUSE))
                )
        return cls(arcs)

    def clauses(
        self, symbols: list[int], token_weights: list[float]
    ) -> Iterator[tuple[float, int, int]]:
        """Yield ``(score, start, end)`` for each matching clause. ``token_weights`` scales each token's arc weight."""
        state = 0
        start = 0
        score = 0.0
        end_symbols = set(map(int, CLAUSE_ENDS))
        for index, symbol in enumerate([*symbols, Symbol.LINE]):
            state, weight = self.arcs[state][symbol]
            if weight:
                score += weight * token_weights[index]
            elif symbol in end_symbols:
                if score:
                    yield score, start, index
                start, score = index + 1, 0.0


def _insult_transition(intensified: bool, symbol: Symbol) -> Transition:
    """Emit ``ABUSE`` for an insult, with a higher weight after an intensifier."""
    if symbol == Symbol.INSULT:
        return False, Symbol.ABUSE, INTENSIFIED if intensified else 1
    return symbol == Symbol.INTENSIFIER, symbol, 1


def _threat_transition(state: tuple[bool, bool, bool], symbol: Symbol) -> Transition:
    """Emit ``ABUSE`` for a direct threat ("hurt you", "will hurt you") or a wish of harm ("hope you rot")."""
    has_intent, addressed, after_harm = state
    if symbol in CLAUSE_ENDS:
        return (False, False, False), symbol, 1
    if (symbol == Symbol.TARGET and after_harm) or (
        symbol == Symbol.FATE and has_intent and addressed
    ):
        return (
            (has_intent, False, False),
            Symbol.ABUSE,
            ANNOUNCED_THREAT if has_intent else BARE_THREAT,
        )
    addressed = symbol == Symbol.TARGET or (addressed and symbol == Symbol.INTENT)
    return (
        (has_intent or symbol == Symbol.INTENT, addressed, symbol == Symbol.HARM),
        symbol,
        1,
    )


def _target_transition(addressed: bool, symbol: Symbol) -> Transition:
    """Upweight abuse that follows a reference to a person in the same clause."""
    weight = TARGETED if addressed and symbol == Symbol.ABUSE else 1
    return (
        symbol == Symbol.TARGET or (addressed and symbol not in CLAUSE_ENDS),
        symbol,
        weight,
    )


def _negation_transition(reach: int, symbol: Symbol) -> Transition:
    """Downweight abuse within the scope of a negation in the same clause. A double negation cancels out."""
    if symbol == Symbol.NEGATION:
        return 0 if reach else NEGATION_SCOPE, symbol, 1
    weight = NEGATED if reach and symbol == Symbol.ABUSE else 1
    return 0 if symbol in CLAUSE_ENDS else max(reach - 1, 0), symbol, weight


def _reported_speech_transition(voice: str, symbol: Symbol) -> Transition:
    """Downweight abuse after a reporting verb, until the end of the sentence or of the quotation it introduces."""
    transitions = {
        ("own", Symbol.REPORT): "reported",
        ("reported", Symbol.STOP): "own",
        ("reported", Symbol.QUOTE): "quoted",
        ("quoted", Symbol.QUOTE): "own",
    }
    weight = REPORTED if voice != "own" and symbol == Symbol.ABUSE else 1
    return (
        "own" if symbol == Symbol.LINE else transitions.get((voice, symbol), voice),
        symbol,
        weight,
    )


TRANSDUCERS = (
    Transducer(False, _insult_transition),
    Transducer((False, False, False), _threat_transition),
    Transducer(False, _target_transition),
    Transducer(0, _negation_transition),
    Transducer("own", _reported_speech_transition),
)
