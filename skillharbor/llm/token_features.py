"""Tokenization and feature extraction for the secret tagger: token shape, context and file-level features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from skillharbor.llm.arrays import hash_spans, find_true_runs

# Cue words that typically appear near credentials and near harmless identifiers, respectively.
CREDENTIAL_WORDS = "apikey auth authorization bearer credential key pass passwd password pwd secret token".split()
IDENTIFIER_WORDS = "build id invoice isbn order ref sku version".split()
_CUES = [word.encode() for word in CREDENTIAL_WORDS + IDENTIFIER_WORDS]
_CUE_SLOTS = np.uint64(4093)
_LENGTH_BIN_EDGES = (2, 4, 6, 8, 12, 16, 20, 28, 40)
_SEPARATOR_GROUPS = (
    " \t",
    "\r\n",
    "=",
    ":",
    "\"'`",
    "-",
    "_",
    ".",
    "/+",
    "@",
    ",;",
    "()[]{}<>",
)
_OTHER_MARK = len(_SEPARATOR_GROUPS)
_EDGE = len(_SEPARATOR_GROUPS) + 1
_SEPARATOR_KINDS = len(_SEPARATOR_GROUPS) + 2
_RATIO_BIN_EDGES = (0.02, 0.1, 0.5)

LOWER, UPPER, DIGIT, NOT_HEX, BEYOND_ASCII, INNER_CAPITAL, LETTER_AFTER_DIGIT = (
    1 << bit for bit in range(7)
)
_KINDS = 2 * LETTER_AFTER_DIGIT
_LENGTHS = len(_LENGTH_BIN_EDGES) + 1
_GAPS = _SEPARATOR_KINDS**2
_WORDS = len(_CUES) + 1
_FILES = (len(_RATIO_BIN_EDGES) + 1) ** 2
FEATURE_SIZES = {
    "kind": _KINDS,
    "kind and length": _KINDS * _LENGTHS,
    "previous kind and mark": _KINDS * _SEPARATOR_KINDS,
    "next kind and mark": _KINDS * _SEPARATOR_KINDS,
    "gap before": _GAPS,
    "gap after": _GAPS,
    "word": _WORDS,
    "previous word and gap": _WORDS * _GAPS,
    "second word before": _WORDS,
    "next word": _WORDS,
    "file": _FILES,
}


def _build_byte_tables() -> tuple[bytes, np.ndarray]:
    char_flags = np.zeros(256, np.uint8)
    separator_ids = np.full(256, _OTHER_MARK)
    for alphabet, flag in (
        (string.ascii_lowercase, LOWER),
        (string.ascii_uppercase, UPPER),
        (string.digits, DIGIT),
    ):
        char_flags[list(alphabet.encode())] = [
            flag if char in string.hexdigits else flag | NOT_HEX for char in alphabet
        ]
    char_flags[0x80:] = BEYOND_ASCII
    for separator_id, characters in enumerate(_SEPARATOR_GROUPS):
        separator_ids[list(characters.encode())] = separator_id
    return char_flags.tobytes(), separator_ids


def _build_cue_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return the cue word hashes, indexed by 1-based cue ID, and a lookup table from hash slot to cue ID."""
    bounds = np.cumsum([0, 0, *map(len, _CUES)])
    hashes = hash_spans(b"".join(_CUES), bounds[:-1], bounds[1:])
    cue_ids = np.zeros(_CUE_SLOTS, np.intp)
    cue_ids[hashes % _CUE_SLOTS] = np.arange(_WORDS)
    return hashes, cue_ids


_KIND_OF_BYTE, _MARK_OF_BYTE = _build_byte_tables()
_CUE_HASHES, _CUE_OF_SLOT = _build_cue_tables()
_LENGTH_CLASS = np.digitize(np.arange(_LENGTH_BIN_EDGES[-1] + 1), _LENGTH_BIN_EDGES)


@dataclass(frozen=True)
class Tokens:
    """Alphanumeric tokens from a batch of files, with their file indices, byte offsets and FEATURE_SIZES features."""

    file: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: list[np.ndarray]


def tokenize(files: Sequence[bytes]) -> Tokens:
    """Tokenize UTF-8 texts and extract per-token features. Features never cross text boundaries."""
    data = b"\n".join([*files, b"\n"])
    offsets = np.cumsum([0, *(len(text) + 1 for text in files)])
    codes = np.frombuffer(data, np.uint8)
    char_flags = np.frombuffer(data.translate(_KIND_OF_BYTE), np.uint8).copy()
    starts, ends = find_true_runs(char_flags > 0)
    if not len(starts):
        return Tokens(starts, starts, ends, [starts] * len(FEATURE_SIZES))
    bounds = np.searchsorted(starts, offsets)
    counts = np.diff(bounds)
    file_ids = np.repeat(np.arange(len(files)), counts)
    first_tokens = bounds[:-1][counts > 0]
    last_tokens = bounds[1:][counts > 0] - 1

    def shift_within_file(
        values: np.ndarray, step: int, fill_value: int = 0
    ) -> np.ndarray:
        shifted = np.roll(values, step)
        shifted[first_tokens if step > 0 else last_tokens] = fill_value
        return shifted

    left, right = char_flags[:-1], char_flags[1:]
    right |= ((left & LOWER > 0) & (right & UPPER > 0)) * np.uint8(INNER_CAPITAL)
    right |= ((left & DIGIT > 0) & (right & (LOWER | UPPER) > 0)) * np.uint8(
        LETTER_AFTER_DIGIT
    )
    kind = np.bitwise_or.reduceat(char_flags, starts).astype(np.intp)
    hashes = hash_spans(data.lower(), starts, ends)
    cue_ids = _CUE_OF_SLOT.take((hashes % _CUE_SLOTS).view(np.intp))
    cue_ids *= _CUE_HASHES.take(cue_ids) == hashes
    # Encode each gap between tokens by its first separator (skipping one leading space) and its last.
    gap_ends = np.roll(starts, -1) - 1
    first_separator = _MARK_OF_BYTE.take(
        codes.take(ends + ((codes.take(ends) == ord(" ")) & (ends < gap_ends)))
    )
    last_separator = _MARK_OF_BYTE.take(codes.take(gap_ends))
    first_separator[last_tokens] = last_separator[last_tokens] = _EDGE
    gap_after = first_separator * _SEPARATOR_KINDS + last_separator
    gap_before = np.roll(gap_after, 1)
    previous_cue_ids = shift_within_file(cue_ids, 1)
    digit_ratio_bins, assignment_ratio_bins = (
        np.digitize(
            np.bincount(file_ids[mask], minlength=len(files)) / np.maximum(counts, 1),
            _RATIO_BIN_EDGES,
        )
        for mask in (kind & DIGIT > 0, first_separator == _SEPARATOR_GROUPS.index("="))
    )
    features = {
        "kind": kind,
        "kind and length": kind * _LENGTHS
        + _LENGTH_CLASS.take(ends - starts, mode="clip"),
        "previous kind and mark": shift_within_file(
            kind * _SEPARATOR_KINDS + last_separator, 1, _EDGE
        ),
        "next kind and mark": shift_within_file(kind, -1) * _SEPARATOR_KINDS
        + last_separator,
        "gap before": gap_before,
        "gap after": gap_after,
        "word": cue_ids,
        "previous word and gap": previous_cue_ids * _GAPS + gap_before,
        "second word before": shift_within_file(previous_cue_ids, 1),
        "next word": shift_within_file(cue_ids, -1),
        "file": (
            digit_ratio_bins * (len(_RATIO_BIN_EDGES) + 1) + assignment_ratio_bins
        ).take(file_ids),
    }
    file_starts = offsets.take(file_ids)
    return Tokens(
        file_ids,
        starts - file_starts,
        ends - file_starts,
        [features[name] for name in FEATURE_SIZES],
    )
