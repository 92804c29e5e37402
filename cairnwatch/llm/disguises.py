"""Normalize common obfuscations of identifiers, tracking edits to map spans back to the source."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache
from operator import attrgetter
from typing import NamedTuple

# Maps Cyrillic, Greek and other confusable characters to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(zip("авсԁеһіјкӏморԛѕтԝху", "abcdehijklmopqstwxy", strict=True)),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY", strict=True)),
    **dict(zip("αϲεικορτυνχ", "aceikoptuvx", strict=True)),
    **dict(zip("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ", strict=True)),
    **dict(zip("ɑɡı。｡·−", "agi...-", strict=True)),
}

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {"oh": "0"} | {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# These words rarely mean digits, so they are only converted alongside an unambiguous digit word.
AMBIGUOUS_DIGIT_WORDS = {"oh", "un"}

_DIGIT_NAME = rf"(?:{'|'.join(DIGITS)})\b"
_OPEN = r" {0,2}[\[({<_] ?"
_CLOSE = r" ?[\])}>_] {0,2}"
_BRACKETED_DOT = rf"{_OPEN}(?:dot|punkt|point|punto|\.){_CLOSE}"
_DOMAIN_LABEL = r"[a-z0-9-]{1,63}+"
# A bare "at" is also a common English word, so it only matches before these domain patterns.
_OBFUSCATED_DOMAIN = (
    rf"(?!(?:the|an?) dot )(?:{_DOMAIN_LABEL}(?:\.| dot )){{0,8}}{_DOMAIN_LABEL}(?:{_BRACKETED_DOT}| dot "
    r"(?:com|org|net|edu|gov|info|biz|example|io|co|eu|us|uk|ca|au|de|ch|fr|es|it|nl|ru|cn|jp)\b)"
)
_MAIL_DOMAIN = (
    r"(?:[a-z]{0,9}mail[0-9]{0,3}|yahoo|outlook|icloud|aol|gmx|proton)\.[a-z]"
)
_SYMBOLS = {"at": "@", "dot": ".", "plus": "+"}

UNUSUAL_CHARACTER = re.compile(r"[^\x00-\x7f\xc0-\xff]")
SPELLED_NUMBER = re.compile(rf"\b{_DIGIT_NAME}(?:(?:, |[ -]){_DIGIT_NAME})*+")
SPELLED_SYMBOL = re.compile(
    r"(?=[ \[({<_&%p])"
    rf"(?:(?P<at>{_OPEN}(?:at|arroba|arobase|@){_CLOSE}|&#64;|%40| @ "
    rf"| at (?={_OBFUSCATED_DOMAIN}|{_MAIL_DOMAIN}))"
    rf"|(?P<dot>{_BRACKETED_DOT}|&#46;| dot |(?<=[0-9]) (?:punkt|point|punto|\.) (?=[0-9]))"
    r"|(?P<plus>\bplus ?(?=[0-9])))"
)


class Edit(NamedTuple):
    """A span in the output of a normalization pass, and the input span that it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class NormalizedText:
    """Lowercased, deobfuscated text whose spans can be mapped back to the source."""

    def __init__(self, source: str) -> None:
        self.text = source
        self._passes: list[list[Edit]] = []
        self._transduce(UNUSUAL_CHARACTER, lambda match: _normalize_character(match[0]))
        # Dotted capital I is the only character that gets longer when lowercased.
        self.text = self.text.replace("İ", "I").lower()
        self._transduce(SPELLED_NUMBER, lambda match: _normalize_number(match[0]))
        self._transduce(SPELLED_SYMBOL, lambda match: _SYMBOLS[match.lastgroup])

    @property
    def had_disguises(self) -> bool:
        """Whether any deobfuscation pass changed the text."""
        return bool(self._passes)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced ``text[start:end]``."""
        for edits in reversed(self._passes):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end

    def _transduce(
        self, pattern: re.Pattern, rewrite: Callable[[re.Match], str]
    ) -> None:
        edits = []

        def rewrite_and_record(match: re.Match) -> str:
            replacement = rewrite(match)
            if replacement != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        self.text = pattern.sub(rewrite_and_record, self.text)
        if edits:
            self._passes.append(edits)


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span of a pass that produced the output character at ``position``."""
    n_preceding = bisect_right(edits, position, key=attrgetter("start"))
    if n_preceding:
        edit = edits[n_preceding - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


@lru_cache(2**16)
def _normalize_character(character: str) -> str:
    match unicodedata.category(character):
        case "Cf":
            return ""
        case "Nd":
            return str(unicodedata.digit(character))
        case "Pd":
            return "-"
    normalized = HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character


def _normalize_number(text: str) -> str:
    words = re.findall(r"\w+", text)
    return (
        text
        if AMBIGUOUS_DIGIT_WORDS.issuperset(words)
        else "".join(map(DIGITS.get, words))
    )
