"""Lookup table of coarse Unicode character classes for vectorised code."""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np

# Order matters: `>= MARK` matches word characters and `>= LETTER` matches letters.
OTHER, SYMBOL, PUNCTUATION, DIGIT, MARK, LETTER, CAPITAL = range(7)
_CLASS_BY_CATEGORY = {"S": SYMBOL, "P": PUNCTUATION, "N": DIGIT, "M": MARK, "L": LETTER}


@functools.cache
def character_classes() -> np.ndarray:
    """Return the character class of every code point.

    Models embed this table so that all machines use the same Unicode version.
    """
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = (
        CAPITAL if name == "Lu" else _CLASS_BY_CATEGORY.get(name[0], OTHER)
        for name in categories
    )
    return np.fromiter(classes, np.uint8)
