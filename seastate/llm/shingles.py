"""64-bit fingerprints of the word shingles of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: A random 64-bit number for each byte, so that similar bytes give unrelated sums.
_BYTES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """The numbers of ``x`` spread over all 64 bits; each seed gives another order."""
    x = x ^ np.uint64(seed * 0xD6E8FEB86659FD93 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Fingerprints:
    """Hashes the shingles of texts; keeps the powers that the rolling hash needs."""

    def __init__(self, words: int = WORDS):
        self.words = words
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """One number for each run of ``self.words`` words, in order; a shorter text is one shingle.

        Equal runs have equal numbers. Different ones agree with a probability of about 2**-64.
        """
        if not words:
            return np.zeros(0, np.uint64)
        text = np.frombuffer(b" ".join(words), np.uint8)
        if len(text) >= len(self.powers):
            n = 2 * len(text) + 1
            self.powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _STEP)]))
            self.inverses = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _BACK)]))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[text] * self.powers[: len(text)])])
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
        k = min(self.words, len(words))
        starts, ends = starts[: len(words) - k + 1], ends[k - 1 :]
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def shingle_sets(texts: list[bytes], prints: Fingerprints) -> Iterator[np.ndarray]:
    """The distinct shingles of each text in ascending order, with A-Z as a-z; words end at white space."""
    for t in texts:
        s = np.sort(prints(t.lower().split()))  # much faster than np.unique
        yield s[np.append(s[1:] != s[:-1], True)[: len(s)]]


def set_number(shingles: np.ndarray) -> int:
    """A number for the whole set; sets that differ agree with a probability of about 2**-64."""
    return int(np.add.reduce(mixed(shingles, 1)).astype(np.int64)) if len(shingles) else 0
