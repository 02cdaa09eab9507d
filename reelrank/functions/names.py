"""Normalization and fuzzy matching helpers for personal names."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps lowercase Latin letters with a diacritic (accent, stroke or hook) to their base letter, using Unicode names.
_BASE_LETTERS = {
    chr(code_point): match[1].lower()
    for code_point in range(0x2000)
    if (
        match := re.match(
            "LATIN SMALL LETTER ([A-Z]) WITH ", unicodedata.name(chr(code_point), "")
        )
    )
}


def fold(name: Column | str) -> Column:
    """Lowercase a name, strip diacritics and keep only letters and digits: ``Łódź, Jr.`` becomes ``lodzjr``."""
    unaccented = F.translate(
        F.lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_replace(
        unaccented, r"[^\p{L}\p{M}\p{N}]|\p{InCombiningDiacriticalMarks}", ""
    )


def delete_char_at(text: Column | str, position: Column | str) -> Column:
    """Delete the character at the 1-based ``position``. Strings one edit apart share a deletion variant."""
    return F.overlay(text, F.lit(""), position, 1)
