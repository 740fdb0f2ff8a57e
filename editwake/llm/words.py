"""Vectorized word tokenization and hashing."""

import numpy as np

from editwake.llm.tasks import run_starts

# Character class bit flags. SIGN covers punctuation and symbols; whitespace is neither WORD nor SIGN.
WORD, SIGN, UPPER, LOWER = 1, 2, 4, 8

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def _classify_character(character: str) -> int:
    char_class = WORD if character.isalnum() else 0 if character.isspace() else SIGN
    return char_class | UPPER * character.isupper() | LOWER * character.islower()


# Lookup tables for the Basic Multilingual Plane. Higher code points clip to the last entry, a SIGN.
_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(code)) for code in range(1 << 16)], np.uint8
)
_LOWERCASE_OFFSETS = np.array(
    [ord(chr(code).lower()[0]) - code for code in range(1 << 16)], np.int32
)


class CharacterIndex:
    """A text's character classes (`kinds`) and prefix sums for case-insensitive substring hashes."""

    def __init__(self, text: str):
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4").astype(np.int64)
        self.kinds = _CHARACTER_CLASSES.take(code_points, mode="clip")
        code_points += _LOWERCASE_OFFSETS.take(code_points, mode="clip")
        self._powers = np.full(len(code_points), _HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points.view(np.uint64) * self._powers, out=self._sums[1:])
        self._unshift = np.uint64(pow(_HASH_BASE_INVERSE, len(code_points), 1 << 64))

    def runs(self, class_mask: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of same-class character runs matching `class_mask`."""
        masked = np.zeros(len(self.kinds) + 1, np.uint8)
        np.bitwise_and(self.kinds, class_mask, out=masked[:-1])
        bounds = run_starts(masked).nonzero()[0]
        matching_runs = masked[bounds].nonzero()[0]
        return bounds[matching_runs], bounds[matching_runs + 1]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shifts = self._powers[-1 - starts] * self._unshift
        return mix_bits((self._sums[ends] - self._sums[starts]) * shifts)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that both high and low bits depend on all input bits."""
    values = (values ^ values >> np.uint64(29)) * np.uint64(_HASH_BASE)
    return values ^ values >> np.uint64(32)


def ngram_hashes(items: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Return an array of n-gram hashes for each n from 1 to `max_n`."""
    ngrams = [items * np.uint64(_HASH_BASE)]
    for length in range(1, max_n):
        ngrams.append((ngrams[-1][:-1] + items[length:]) * np.uint64(_HASH_BASE))
    return ngrams


def shingle_hashes(text: str, shingle_size: int) -> np.ndarray:
    """Return a 63-bit hash per word shingle. Shorter texts yield one, or none if they have no words."""
    char_index = CharacterIndex(text)
    word_hashes = char_index.hashes(*char_index.runs(WORD))
    shingles = ngram_hashes(word_hashes, min(shingle_size, len(word_hashes)))[-1]
    return (mix_bits(shingles) >> np.uint64(1)).view(np.int64)
