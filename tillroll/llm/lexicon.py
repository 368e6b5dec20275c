"""Weighted lexicon matching with homoglyph and leetspeak normalization."""

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

from tillroll.llm.words import ALPHANUMERIC_TABLE, merge_spans

# Cyrillic, Greek and other homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Maps leetspeak digits and symbols to letters. 1 can mean i or l, so both normalize to i.
LEETSPEAK_TABLE = str.maketrans("0134578@$", "oieastbas")
# Benign phrases that contain potentially offensive words.
ALLOWLIST_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
)
# Added to every word count so that a single hit cannot saturate the score of a very short text.
SMOOTHING_WORDS = 50

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_NON_LATIN1_PATTERN = re.compile(r"[^\x00-\x7FÀ-ÖØ-öø-ÿ]")
_LEETSPEAK_PATTERN = re.compile(r"[0-9]|[@$][a-z]")
_TOKEN_PATTERN = re.compile(r"(?:[^\W_]|[@$]++(?=[^\W_]))++|[@$]++")
_SKELETON_TABLE = ALPHANUMERIC_TABLE.replace(b"l", b"i")


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A trailing ``*`` makes a term a prefix match.

    A text scores ``1 - (1 - base_rate) * exp(-total hit weight / (words + SMOOTHING_WORDS))``, so
    one hit of weight 100 in a 94-word text scores 0.5. Hits inside ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLIST_PHRASES
    base_rate: float = 0.0

    def __post_init__(self) -> None:
        if min(self.weights.values(), default=0) < 0 or not 0 <= self.base_rate <= 1:
            raise ValueError(
                "weights must not be negative, and base_rate must be a probability"
            )


class LexiconMatcher:
    """Matches a lexicon's normalized terms and exceptions with one Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        entries = [(term, term) for term in lexicon.weights]
        for phrase, term in entries + [(phrase, None) for phrase in lexicon.exceptions]:
            if normalized := normalize_text(phrase):
                pattern = (
                    f" {normalized}" if phrase.endswith("*") else f" {normalized} "
                )
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def densities(self, normalized: str) -> dict[str, float]:
        """Return each term's hit count in a normalized text, divided by the smoothed word count."""
        hits, exception_hits = [], []
        for end, (length, term) in (
            self._automaton.iter(f" {normalized} ") if self._automaton else ()
        ):
            (hits if term else exception_hits).append((end + 1 - length, end, term))
        exception_spans = merge_spans(hit[:2] for hit in exception_hits)
        counts = Counter(
            term
            for start, end, term in hits
            if not _is_within_spans(exception_spans, start, end)
        )
        length = normalized.count(" ") + 1 + SMOOTHING_WORDS
        return {term: count / length for term, count in counts.items()}

    def score(self, text: str) -> tuple[float, list[str]]:
        """Return the text's score and its matched terms in sorted order."""
        densities = self.densities(normalize_text(text))
        weighted_sum = sum(
            self._lexicon.weights[term] * density for term, density in densities.items()
        )
        return 1 - (1 - self._lexicon.base_rate) * math.exp(-weighted_sum), sorted(
            densities
        )


def normalize_text(text: str) -> str:
    """Normalize a text to lowercase words separated by single spaces.

    Styled letters and homoglyphs are mapped to Latin letters, and invisible characters are removed.
    Leetspeak is decoded only inside words, so numbers are unchanged. Accents are preserved because
    they distinguish words.
    """
    if not text.isascii() and _NON_LATIN1_PATTERN.search(text):
        text = _NON_LATIN1_PATTERN.sub(
            _normalize_character, unicodedata.normalize("NFKC", text)
        )
    text = text.lower()
    if _LEETSPEAK_PATTERN.search(text):
        text = " ".join(
            w if w.isalpha() else _TOKEN_PATTERN.sub(_decode_leetspeak, w)
            for w in text.split()
        )
    return b" ".join(text.encode().translate(_SKELETON_TABLE).split()).decode()


def _normalize_character(match: re.Match) -> str:
    category = unicodedata.category(character := match[0])
    if category in ("Cf", "Mn"):
        return ""
    return (
        _HOMOGLYPH_TO_LATIN.get(character, character) if category[0] in "LMN" else " "
    )


def _decode_leetspeak(match: re.Match) -> str:
    word = match[0]
    return word.translate(LEETSPEAK_TABLE) if any(map(str.isalpha, word)) else word


def _is_within_spans(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    index = bisect_right(spans, (start, math.inf))
    return index > 0 and end <= spans[index - 1][1]
