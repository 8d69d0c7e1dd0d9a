"""Text normalization that maps obfuscated spellings, such as `1d10t` or `$tup!d`, to plain ones."""

import re
import sys
import unicodedata

import numpy as np

# Homoglyphs of each Latin letter: digits, then Cyrillic, Greek and other Latin letters.
# A `1` can mean either `i` or `l`, so both letters normalize to `i`.
HOMOGLYPHS = {
    "a": "4аαɑ",
    "b": "8вβ",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "3еєε",
    "g": "9ɡ",
    "h": "нһ",
    "i": "1lіӏιıł",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "пη",
    "o": "0оοø",
    "p": "рρ",
    "q": "ԛ",
    "s": "5ѕ",
    "t": "7тτ",
    "u": "υμ",
    "v": "ѵν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Greek capitals that resemble a different Latin letter than their lowercase forms do.
UPPERCASE_HOMOGLYPHS = {"Η": "h", "Μ": "m", "Ν": "n", "Υ": "y", "Ζ": "z"}
# Ambiguous symbols that can be either punctuation or letter substitutes.
SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i", "|": "i", "+": "t"}

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
} | UPPERCASE_HOMOGLYPHS
_NUMBER = re.compile(r"[0-9](?<!\w.)[0-9]*+(?![\w@$])")
_SYMBOL_IN_WORD = re.compile(r"[@$!|+](?:(?=[@$]?\w)|(?<=\w[@$])|(?<=\w[@$]{2}))")
_SPACE, _UNSEEN, _INVISIBLE = ord(" "), 0, 1


class TextNormalizer:
    """Normalizes text, caching the result for each code point."""

    def __init__(self):
        self._folded = np.zeros(sys.maxunicode + 1, "<u4")

    def fold(self, text: str) -> str:
        """Return the normalized, lowercase words with a single space before and after each.

        Accents and invisible characters are removed. Standalone numbers are replaced with `2`
        rather than mapped to letters.
        """
        code_points = np.frombuffer(
            f" {_NUMBER.sub('2', text)} ".encode("utf-32-le"), "<u4"
        )
        normalized = self._folded.take(code_points)
        if normalized.min() <= _INVISIBLE:
            for code_point in np.unique(code_points[normalized == _UNSEEN]).tolist():
                self._folded[code_point] = _normalize_character(chr(code_point))
            normalized = self._folded.take(code_points)
            normalized = normalized[normalized != _INVISIBLE]
        in_word = normalized != _SPACE
        return " " + normalized[1:][in_word[1:] | in_word[:-1]].tobytes().decode(
            "utf-32-le"
        )

    def readings(self, text: str) -> list[str]:
        """Return the normalized text, plus a variant with in-word symbols as letters, if any."""
        substituted, n_substitutions = _SYMBOL_IN_WORD.subn(
            lambda match: SYMBOL_TO_LETTER[match[0]], text
        )
        return (
            [self.fold(text), self.fold(substituted)]
            if n_substitutions
            else [self.fold(text)]
        )


def _normalize_character(character: str) -> int:
    if unicodedata.category(character) in ("Cf", "Mn", "Me", "Mc"):
        return _INVISIBLE
    decomposed = unicodedata.normalize("NFKD", character)
    if sum(map(str.isalnum, decomposed)) > 1:
        decomposed = character
    letter = UPPERCASE_HOMOGLYPHS.get(decomposed[0]) or decomposed[0].lower()[0]
    return ord(_HOMOGLYPH_TO_LETTER.get(letter, letter)) if letter.isalnum() else _SPACE
