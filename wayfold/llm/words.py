"""Vectorised tokenization and word hashing for batches of texts.

A word is a sequence of letters, marks and digits, compared in lower case. In scripts that are
written without spaces, every character is a word.
"""

import unicodedata
from collections.abc import Callable

import numpy as np

from wayfold.llm.batches import offsets, parent_indices

_HASH_BASE = 0x9E3779B97F4A7C15

# Unicode character name prefixes for scripts that are written without spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for each sliding window of `length` consecutive values."""
    ngram_count = max(0, len(hashes) - length + 1)
    window_hashes = hashes[:ngram_count]
    for offset in range(1, length):
        window_hashes = (
            window_hashes * _HASH_BASE + hashes[offset : offset + ngram_count]
        )
    return window_hashes


class TokenizedTexts:
    """A batch of tokenized texts, concatenated in `points` with line feeds around each text.

    Text `t` starts at ``origins[t]`` and contains the words ``edges[t]:edges[t + 1]``. Word `w`
    spans ``points[starts[w]:ends[w]]``, belongs to text ``owner[w]`` and hashes to ``hashes[w]``.
    """

    def __init__(self, texts: list[str]):
        self.points = code_points("\n".join(["", *texts, ""]))
        self.origins = offsets([len(text) + 1 for text in texts]) + 1
        self._alphabet = np.flatnonzero(np.bincount(self.points))

        char_codes = self.classify(_normalise_code_point, np.uint64)
        is_word_char = char_codes > 0
        is_joinable = is_word_char & ~self.classify(_is_unspaced_script)
        continues_word = is_joinable[:-1] & is_joinable[1:]
        self.starts = np.flatnonzero(is_word_char[1:] & ~continues_word) + 1
        self.ends = np.flatnonzero(is_word_char[:-1] & ~continues_word) + 1
        self.edges = np.searchsorted(self.starts, self.origins)
        self.owner = parent_indices(self.edges)

        self._powers = np.cumprod(np.full(len(char_codes), _HASH_BASE, np.uint64))
        self._sums = np.cumsum(
            np.multiply(char_codes, self._powers, out=char_codes), out=char_codes
        )
        self.hashes = self.prefix_hashes(self.ends)

    def classify(
        self, classifier: Callable[[str], int], dtype: type = bool
    ) -> np.ndarray:
        """Map every character through `classifier`, calling it once per distinct character."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [
            classifier(chr(code_point)) for code_point in self._alphabet.tolist()
        ]
        return lookup_table[self.points]

    def prefix_hashes(self, ends: np.ndarray) -> np.ndarray:
        """Hash the prefix of each word up to its exclusive end offset in `ends`."""
        sums = self._sums[ends - 1] - self._sums[self.starts - 1]
        # Scale to a common power and divide by it to make the hash independent of word position.
        inverse = pow(_HASH_BASE, -len(self._powers), 1 << 64)
        return mix64(sums * self._powers[-self.starts] * inverse)


def _normalise_code_point(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def _is_unspaced_script(character: str) -> bool:
    return unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
