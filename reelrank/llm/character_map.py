"""Text normalisation using the replacement rules of a SentencePiece model.

The longest matching rule is applied at each position. The ``Precompiled`` normaliser in ``tokenizers`` works per
grapheme instead, which drops stacked accents and half of a CRLF and leaves Hangul uncomposed.
"""

import re
from collections.abc import Mapping


class CharacterMap:
    """Translates text per character, using longest-match search only in clusters where a longer rule may match."""

    def __init__(self, rules: Mapping[str, str]):
        self._rules = rules
        self._longest = max(map(len, rules), default=1)
        self._singles = {
            ord(source): target for source, target in rules.items() if len(source) == 1
        }
        suffix_chars = "".join(
            sorted({char for source in rules for char in source[1:]})
        )
        self._cluster = re.compile(
            f"(?s)(.[{re.escape(suffix_chars)}]+)" if suffix_chars else "(?!)"
        )

    def apply(self, text: str) -> str:
        parts = self._cluster.split(text)
        parts[::2] = [segment.translate(self._singles) for segment in parts[::2]]
        parts[1::2] = [self._longest_first(cluster) for cluster in parts[1::2]]
        return "".join(parts)

    def _longest_first(self, cluster: str) -> str:
        replacements, start = [], 0
        while start < len(cluster):
            source = cluster[start : start + self._longest]
            while len(source) > 1 and source not in self._rules:
                source = source[:-1]
            replacements.append(self._rules.get(source, source))
            start += len(source)
        return "".join(replacements)
