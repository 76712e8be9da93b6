"""Places where text can be cut before byte-level BPE without changing its tokens.

Byte-level BPE first splits text by a pattern. Its matches are contractions and
runs of letters, of digits, of signs or of white space, the first three with at
most one space before them. Where such a run is sure to end, text can be cut.
That gives words, few of which are distinct, so each needs encoding only once.
"""

from __future__ import annotations

import numpy as np

# Kinds of characters, as far as their bytes tell. Zero: any other, perhaps white space.
_SPACE, _SIGN, _APOSTROPHE, _DIGIT, _LETTER, _SOLID = (1 << i for i in range(6))


def _kinds() -> np.ndarray:
    """The kind of a character by its first byte."""
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[0x21:0x7F] = _SIGN
    kinds[ord("'")] = _APOSTROPHE
    kinds[[*b"\t\n\v\f\r "]] = _SPACE
    kinds[[*b"0123456789"]] = _DIGIT
    kinds[[b for b in range(128) if chr(b).isalpha()]] = _LETTER
    kinds[0xC3:0xC9] = _LETTER  # U+00C0 to U+023F, but for two signs
    kinds[[*range(0xC9, 0xE1), *range(0xE4, 0xF5)]] = _SOLID  # no white space among these
    return kinds


_KINDS = _kinds()
#: By kind: the kinds before which its run is sure to end. An apostrophe may belong to the letters after it.
_ENDS_BEFORE = np.zeros(64, dtype=np.uint8)
_ENDS_BEFORE[_LETTER] = _SPACE | _SIGN | _APOSTROPHE | _DIGIT
_ENDS_BEFORE[_DIGIT] = _SPACE | _SIGN | _APOSTROPHE | _LETTER
_ENDS_BEFORE[_SIGN] = _SPACE | _DIGIT | _LETTER
_ENDS_BEFORE[[_APOSTROPHE, _SOLID]] = _SPACE


def piece_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces start in ``data``, the UTF-8 bytes of texts one after the other; each text starts a piece."""
    kinds = _KINDS[data]
    later = np.flatnonzero((data & 0xC0) == 0x80)
    for _ in range(3):  # a character's later bytes are of the kind of its first
        kinds[later] = kinds[later - 1]
    kinds[later[(data[later - 1] == 0xC3) & np.isin(data[later], (0x97, 0xB7))]] = 0  # the signs for times and divided by
    cuts = np.zeros(len(data) + 1, dtype=bool)
    cuts[1:-1] = _ENDS_BEFORE[kinds[:-1]] & kinds[1:] != 0
    cuts[text_starts] = True
    # A line feed alone between two other characters is a match of its own.
    feeds = np.flatnonzero(data[:-1] == 0x0A)
    cuts[feeds[cuts[feeds] & (kinds[feeds + 1] > _SPACE)] + 1] = True
    return np.flatnonzero(cuts[:-1])
