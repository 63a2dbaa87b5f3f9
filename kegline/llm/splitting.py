"""Splitting texts by the patterns of tokenizers, quickly where a text is all Latin."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import regex

LATIN_END = 0x250
BLANK = r"\t-\r \x85\xa0"  # Unicode white space in that range; the plain module's \s has more
beyond_latin = re.compile(f"[^\\x00-\\u{LATIN_END - 1:04x}]").search


def _latin(kind: str) -> str:
    """The characters of a Unicode category, up to the end of the Latin blocks, as ranges."""
    ranges: list[list[int]] = []
    for code in range(LATIN_END):
        if unicodedata.category(chr(code))[0] == kind:
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in ranges)


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """All matches of ``pattern`` in a text. Its classes \\p{L} and \\p{N} are spelt
    out for texts without other scripts, for which the plain module is faster."""
    anywhere = regex.compile(pattern).findall
    spelt = pattern.replace(r"[\p{L}]", r"\p{L}").replace(r"[\p{N}]", r"\p{N}")
    spelt = spelt.replace(r"[^\s\p{L}\p{N}]", f"[^{BLANK}{_latin('L')}{_latin('N')}]")
    spelt = spelt.replace(r"\s", f"[{BLANK}]").replace(r"\S", f"[^{BLANK}]").replace(r"\p{L}", f"[{_latin('L')}]").replace(r"\p{N}", f"[{_latin('N')}]")
    if r"\p" in spelt:
        return anywhere
    latin = re.compile(spelt).findall
    return lambda text: anywhere(text) if beyond_latin(text) else latin(text)
