"""Synthetic training examples for the secret tagger: credentials and hard negatives to insert into real text.

Labelled credentials are not publicly available, and a tagger trained only on pattern matches would not generalize
beyond them. Every value here is randomly generated and is not a real credential.
"""

from __future__ import annotations

import random
import string

from skillharbor.llm.token_features import CREDENTIAL_WORDS, IDENTIFIER_WORDS

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits
# Contexts in which credentials appear. Assignments name the credential, so even a short or simple value counts as one.
_ASSIGNMENT_TEMPLATES = (
    '{cue} = "{value}"',
    "{cue}={value}",
    "{cue}: {value}",
    '"{cue}": "{value}"',
    "{cue} = '{value}'",
)
_OTHER_TEMPLATES = (
    "{value}",
    "{cue} {value}",
    "Authorization: Bearer {value}",
    "db://{word}:{value}@{word}.example",
)


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _word(rng: random.Random) -> str:
    return _random_string(rng, string.ascii_lowercase, 3, 9)


def _random_digits(rng: random.Random, min_length: int, max_length: int) -> str:
    return _random_string(rng, string.digits, min_length, max_length)


def generate_credential(rng: random.Random) -> tuple[str, str, str]:
    """Return a random credential with its surrounding text, as ``(prefix, credential, suffix)``."""
    keys = [
        _random_string(rng, _BASE62, 20, 48),
        _random_string(rng, _BASE62 + "+/", 32, 64) + rng.choice(_BASE62),
        _random_string(rng, _BASE32, 20, 32),
        _random_string(rng, _HEX, 32, 64),
        _random_string(rng, _HEX, 32, 64).upper(),
        _random_string(rng, string.ascii_lowercase, 2, 4)
        + rng.choice("_-")
        + _random_string(rng, _BASE62, 24, 48),
        ".".join(_random_string(rng, _BASE62, 16, 40) for _ in range(3)),
    ]
    template = rng.choice(_ASSIGNMENT_TEMPLATES + _OTHER_TEMPLATES)
    passwords = (
        [_random_string(rng, _BASE62, 8, 16), _word(rng) + _random_digits(rng, 2, 5)]
        if template in _ASSIGNMENT_TEMPLATES
        else []
    )
    cue = rng.choice((str.lower, str.upper))(rng.choice(CREDENTIAL_WORDS))
    prefix, suffix = (
        part.format(cue=cue, word=_word(rng)) for part in template.split("{value}")
    )
    return prefix, rng.choice(keys + passwords), suffix


def generate_hard_negative(rng: random.Random) -> str:
    """Return a random number, address, identifier or phrase that a tagger might misclassify as a credential."""
    choices = [
        _random_digits(rng, 4, 19),
        ".".join(_random_digits(rng, 1, 3) for _ in range(rng.randint(2, 4))),
        f"+{_random_digits(rng, 1, 2)} ({_random_digits(rng, 3, 3)}) {_random_digits(rng, 3, 3)}-{_random_digits(rng, 4, 4)}",
        f"{_random_digits(rng, 4, 4)}-{_random_digits(rng, 2, 2)}-{_random_digits(rng, 2, 2)}T{_random_digits(rng, 2, 2)}:00:00Z",
        f"{_word(rng)}.{_random_digits(rng, 1, 3)}@{_word(rng)}{_random_digits(rng, 0, 2)}.example",
        f"https://{_word(rng)}.example/{_word(rng)}/{_random_digits(rng, 1, 6)}?page={_random_digits(rng, 1, 2)}",
        _word(rng) + "".join(_word(rng).title() for _ in range(rng.randint(1, 4))),
        "_".join(_word(rng) for _ in range(rng.randint(2, 4))),
        "".join(_word(rng) for _ in range(rng.randint(3, 8))),
        rng.choice(IDENTIFIER_WORDS)
        + rng.choice((" ", ": ", " = "))
        + _random_string(rng, _HEX, 4, 11),
        _word(rng)
        + rng.choice(('="{}"', ' = "{}"', ": {}", " = {}")).format(_word(rng)),
        rng.choice(CREDENTIAL_WORDS)
        + rng.choice(("", ".", ",", " = None", " = true", ": the")),
    ]
    return rng.choice((str, str, str, str.upper))(rng.choice(choices))
