"""Split text with a vocabulary's regex pattern exactly as the tokenizer libraries do.

The regex package may support a newer Unicode version than those libraries, which treat newly added
letters and digits as symbols. Such characters are therefore masked with a placeholder symbol while matching.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

# The split pattern that the public byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Most words are a single match of that pattern, which Arrow can check in one vectorised call.
_PLAIN_WORD = r"^ ?\pL+$"
_ALPHANUMERIC_RUN = r"[\p{L}\p{N}]+"
_PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"
_NEVER_MATCH = r"[^\s\S]"


class Splitter:
    """Splits text into matches of `pattern`, which must not contain capturing groups."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._too_recent = regex.compile(_too_recent())

    def is_one_match(self, words: pa.Array) -> pa.Array:
        """Return a mask that is true only for words known to need no splitting."""
        return pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD),
            self._pattern.pattern == SPLIT_PATTERN,
        )

    def split(self, texts: pa.Array) -> list[list[str]]:
        """Return the pattern matches in each text."""
        values = texts.to_numpy(zero_copy_only=False)
        matches = list(map(self._pattern.findall, values))
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self._too_recent.pattern)
        ).to_pylist():
            masked = self._too_recent.sub(_PLACEHOLDER_SYMBOL, values[row])
            matches[row] = [
                values[row][slice(*match.span())]
                for match in self._pattern.finditer(masked)
            ]
        return matches


@cache
def _too_recent() -> str:
    """Build a character class of the letters and digits recognised by `regex` but not by `tokenizers`."""
    alphanumerics = "".join(
        regex.findall(_ALPHANUMERIC_RUN, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    code_points = list(
        map(
            ord,
            normalizers.Replace(Regex(_ALPHANUMERIC_RUN), "").normalize_str(
                alphanumerics
            ),
        )
    )
    if not code_points:
        return _NEVER_MATCH
    ranges = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in ranges) + "]"
