"""A weighted grammar for scoring abusive clauses, composed of five finite-state transducers.

Each accepting path selects one insult or threat in a clause and weights it by its context: a target
increases the weight, while negation and reported speech sharply reduce it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from enum import IntEnum
from functools import reduce

from skillharbor.llm.transducers import Arc, Transducer

Symbol = IntEnum(
    "Symbol",
    "WORD STOP QUOTE INSULT VIOLENCE INTENT TARGET NEGATION SAYING ATTACK",
    start=0,
)

# English seed words for each grammar symbol. Apostrophes are stripped before lookup.
SEED_WORDS = {
    Symbol.INSULT: "bastard cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum scumbag stupid",
    Symbol.VIOLENCE: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle",
    Symbol.INTENT: "going gonna ill shall should wanna want will",
    Symbol.TARGET: "he her hes him she shes them they theyre u you your youre yourself",
    Symbol.NEGATION: "aint arent cant dont isnt never no nobody nor not wasnt wont wouldnt",
    Symbol.SAYING: "alleged called calls claimed claims quoted reported said says shouted told wrote",
}
SEED_WEIGHTS = {Symbol.INSULT: 1.0, Symbol.VIOLENCE: 1.0}
THREAT_FACTOR = 1.2
TARGET_FACTOR = 3.0
NEGATED_FACTOR = 0.05
REPORTED_FACTOR = 0.15
# Number of following tokens that an intent, target or negation word applies to.
CONTEXT_WINDOW_TOKENS = 4
STEM_MARK = b"*"
STEM_BYTES = (4, 5, 6, 7)
MAX_CACHED_WORDS = 500_000

_CLAUSE_DELIMITERS = ".!?;\n"
_WORD_SEPARATORS = "".join(
    sorted(set(string.punctuation) - set(_CLAUSE_DELIMITERS + '"'))
)
_PUNCTUATION_TABLE = bytes.maketrans(
    (_CLAUSE_DELIMITERS + _WORD_SEPARATORS).encode(),
    ("." * len(_CLAUSE_DELIMITERS) + " " * len(_WORD_SEPARATORS)).encode(),
)
_TYPOGRAPHIC_REPLACEMENTS = {
    "’": "'",
    "“": '"',
    "”": '"',
    "„": '"',
    "«": '"',
    "»": '"',
    "…": ".",
    "—": " ",
    "¡": " ",
    "¿": " ",
}


def tokens_of(text: str) -> list[bytes]:
    """Tokenize text into lowercase words, normalizing clause delimiters to periods and quotation marks to ASCII."""
    text = text.lower()
    if not text.isascii():
        for char, replacement in _TYPOGRAPHIC_REPLACEMENTS.items():
            text = text.replace(char, replacement)
    return (
        text.encode()
        .translate(_PUNCTUATION_TABLE, b"'")
        .replace(b".", b" . ")
        .replace(b'"', b' " ')
        .split()
    )


def get_lexicon_entries(word: bytes) -> list[bytes]:
    """Return the lexicon lookup keys for a word: the word itself and its stems."""
    return [word, *(word[:size] + STEM_MARK for size in STEM_BYTES if size < len(word))]


def _countdown(left: int, symbol: int, trigger: int) -> int:
    return CONTEXT_WINDOW_TOKENS if symbol == trigger else max(left - 1, 0)


def _insult_arcs(chosen: bool, symbol: int) -> Iterator[Arc]:
    """Select an insult as the attack unless a threat was selected. Only paths with exactly one attack are accepted."""
    if symbol in (Symbol.INSULT, Symbol.ATTACK) and not chosen:
        yield Arc(True, Symbol.ATTACK)
    if symbol != Symbol.ATTACK:
        yield Arc(chosen, symbol)


def _threat_arcs(left: int, symbol: int) -> Iterator[Arc]:
    """Allow a violent verb in the context window after an intent word to be selected as the attack."""
    next_state = _countdown(left, symbol, Symbol.INTENT)
    if symbol == Symbol.VIOLENCE and left:
        yield Arc(next_state, Symbol.ATTACK, THREAT_FACTOR)
    yield Arc(next_state, symbol)


def _target_arcs(state: tuple[int, int], symbol: int) -> Iterator[Arc]:
    """Upweight an attack once if a target appears in the context window before or after it."""
    target_countdown, attack_countdown = state
    is_targeted = (symbol == Symbol.ATTACK and target_countdown) or (
        symbol == Symbol.TARGET and attack_countdown
    )
    next_attack_countdown = (
        0 if is_targeted else _countdown(attack_countdown, symbol, Symbol.ATTACK)
    )
    yield Arc(
        (_countdown(target_countdown, symbol, Symbol.TARGET), next_attack_countdown),
        symbol,
        TARGET_FACTOR if is_targeted else 1.0,
    )


def _negation_arcs(left: int, symbol: int) -> Iterator[Arc]:
    is_negated = symbol == Symbol.ATTACK and left
    yield Arc(
        _countdown(left, symbol, Symbol.NEGATION),
        symbol,
        NEGATED_FACTOR if is_negated else 1.0,
    )


def _reported_speech_arcs(state: tuple[bool, bool], symbol: int) -> Iterator[Arc]:
    """Downweight an attack that follows a reporting verb or is inside quotation marks."""
    seen_reporting_verb, in_quotes = state
    is_reported = symbol == Symbol.ATTACK and (seen_reporting_verb or in_quotes)
    next_state = seen_reporting_verb or symbol == Symbol.SAYING, in_quotes != (
        symbol == Symbol.QUOTE
    )
    yield Arc(next_state, symbol, REPORTED_FACTOR if is_reported else 1.0)


def build_clause_grammar() -> Transducer:
    symbols = list(Symbol)
    cascade = (
        Transducer.build(symbols, 0, _threat_arcs),
        Transducer.build(symbols, False, _insult_arcs, accepts=bool),
        Transducer.build(symbols, (0, 0), _target_arcs),
        Transducer.build(symbols, 0, _negation_arcs),
        Transducer.build(symbols, (False, False), _reported_speech_arcs),
    )
    return reduce(Transducer.then, cascade)


class ClauseScorer(dict):
    """Scores clauses with the grammar. The underlying dict caches word-to-symbol lookups."""

    def __init__(self, grammar: Transducer, insults: Mapping[bytes, float]):
        self.grammar, self.insults = grammar, insults
        self.seeds = {
            word.encode(): symbol
            for symbol, words in SEED_WORDS.items()
            for word in words.split()
        }
        self.seeds |= {b".": Symbol.STOP, b'"': Symbol.QUOTE}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = int(
            self.seeds.get(
                word, Symbol.INSULT if self._learned_weight(word) else Symbol.WORD
            )
        )
        return self[word]

    def _learned_weight(self, word: bytes) -> float:
        return sum(self.insults.get(entry, 0.0) for entry in get_lexicon_entries(word))

    def _weighted(self, word: bytes, symbol: int) -> tuple[int, float]:
        if symbol not in SEED_WEIGHTS:
            return symbol, 1.0
        return symbol, max(
            self._learned_weight(word), SEED_WEIGHTS.get(self.seeds.get(word), 0.0)
        )

    def clause_weights(self, tokens: list[bytes]) -> list[float]:
        """Return the weights of matching clauses. A clause without an insult or violent verb has no accepting path."""
        symbols = bytes(map(self.__getitem__, tokens))
        weights = []
        start = 0
        if any(symbol in symbols for symbol in SEED_WEIGHTS):
            for clause in symbols.split(bytes([Symbol.STOP])):
                if any(symbol in clause for symbol in SEED_WEIGHTS):
                    inputs = map(
                        self._weighted, tokens[start : start + len(clause)], clause
                    )
                    weights.append(self.grammar.weigh(inputs, int(Symbol.ATTACK)))
                start += len(clause) + 1
        return [weight for weight in weights if weight]
