"""Column functions for normalising and splitting moderation text.

Every function here takes and returns a ``Column`` and stays inside the JVM,
except Unicode NFC composition, which Spark lacks: that one step runs as an
Arrow-batched pandas UDF and only receives texts that NFC could change.

The cleaning chain (``clean_text``) is applied identically when a model is
trained and when messages are scored, so the model always sees the surface
form it was fitted on.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

# White space as Python's ``str.isspace`` defines it: the Unicode White_Space
# property plus the four information separators U+001C..U+001F (29 code points).
WS_CLASS = r"\p{IsWhite_Space}\x{1C}-\x{1F}"
WS = f"[{WS_CLASS}]"
NON_WS = f"[^{WS_CLASS}]"
# A text splits into alternating runs of white space and of everything else;
# the runs concatenate back to the original text.
PIECES = f"({WS}+|{NON_WS}+)"

# Links: "http://", "https://" or "www." up to the next white space.
URL = f"(?i)(?:https?://|www\\.){NON_WS}+"
# HTML tags: '<', one or more characters other than '>', then '>'.
TAG = "<[^>]+>"
# Emoji code points removed by the cleaning: symbols and pictographs, emoticons,
# transport and map symbols, alchemical symbols, supplemental symbols and
# pictographs, symbols and pictographs extended-A, miscellaneous symbols,
# dingbats, regional indicators, the zero-width joiner and variation selectors.
EMOJI = (
    "(?![\\x{0}-\\x{1FFF}])["
    "\\x{1F300}-\\x{1F5FF}\\x{1F600}-\\x{1F64F}\\x{1F680}-\\x{1F6FF}"
    "\\x{1F700}-\\x{1F77F}\\x{1F900}-\\x{1F9FF}\\x{1FA70}-\\x{1FAFF}"
    "\\x{2600}-\\x{26FF}\\x{2700}-\\x{27BF}\\x{1F1E6}-\\x{1F1FF}"
    "\\x{200D}\\x{FE00}-\\x{FE0F}]"
)
# A run of three or more of the same code point.
REPEAT = r"(?s)(.)\1{2,}"

# Characters kept when a cleaned token is compared with the lexicon: digits,
# a-z, and the lowercase Vietnamese letters (vowels with every tone mark, and đ).
LEXICON_ALPHABET = (
    "0-9a-zàáảãạăắằẳẵặâấầẩẫậèéẻẽẹêếềểễệìíỉĩịòóỏõọôốồổỗộơớờởỡợùúủũụưứừửữựỳýỷỹỵđ"
)
# Most letters pass the short range check first; lower-cased text has only letters of the
# alphabet between U+1EA0 and U+1EF9.
NOT_LEXICON_ALPHABET = f"(?![a-z\\x{{1EA0}}-\\x{{1EF9}}])[^{LEXICON_ALPHABET}]"
NOT_LEXICON_ALPHABET_OR_SPACE = f"(?![ a-z\\x{{1EA0}}-\\x{{1EF9}}])[^{LEXICON_ALPHABET}]"

# Blocks whose code points are screened for NFC stability below. Texts made only
# of stable code points from these blocks are already in NFC and skip Python.
_SCREENED_BLOCKS = (
    (0x0000, 0x02FF),  # ASCII, Latin-1, Latin extended A/B, IPA, spacing modifiers
    (0x1E00, 0x1EFF),  # Latin extended additional (precomposed Vietnamese letters)
    (0x2000, 0x2BFF),  # punctuation, symbols, arrows, dingbats
    (0x3000, 0x303F),  # CJK punctuation (ideographic space)
    (0xFE00, 0xFE0F),  # variation selectors
    (0xFF00, 0xFFEF),  # halfwidth and fullwidth forms
    (0x1F000, 0x1FAFF),  # emoji and pictographs
)


def _nfc_sensitive(cp: int) -> bool:
    """True when the code point can change, or make its neighbours change, under NFC."""
    ch = chr(cp)
    if unicodedata.combining(ch) or unicodedata.normalize("NFC", ch) != ch:
        return True
    return 0x1161 <= cp <= 0x1175 or 0x11A8 <= cp <= 0x11C2  # Hangul vowel and final jamo


@lru_cache(maxsize=1)
def _nfc_stable_class() -> str:
    """Java character class of code points that never change under NFC.

    Derived from the running Python's Unicode database: a code point is unstable
    when it has a combining class, is altered by NFC on its own, or is the second
    half of a canonical pair (it may compose with the character before it).
    """
    second_halves = set()
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        decomposition = unicodedata.decomposition(chr(cp))
        if decomposition and not decomposition.startswith("<"):
            parts = decomposition.split()
            if len(parts) == 2:
                second_halves.add(int(parts[1], 16))
    ranges: list[tuple[int, int]] = []
    for lo, hi in _SCREENED_BLOCKS:
        start = None
        for cp in range(lo, hi + 1):
            if cp in second_halves or _nfc_sensitive(cp):
                if start is not None:
                    ranges.append((start, cp - 1))
                    start = None
            elif start is None:
                start = cp
        if start is not None:
            ranges.append((start, hi))
    return "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges)


def nfc_may_change(text: Column) -> Column:
    """True when ``text`` holds a code point outside the NFC-stable set."""
    return text.rlike(f"[^{_nfc_stable_class()}]")


@F.pandas_udf(StringType())
def _nfc_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def nfc(text: Column) -> Column:
    """Unicode NFC composition of ``text``; accents are kept.

    Only texts that NFC could change cross into Python; all others pass a null to
    the UDF (almost free in an Arrow batch) and keep their original value.
    """
    return F.coalesce(_nfc_udf(F.when(nfc_may_change(text), text)), text)


# --- the seven cleaning steps, each usable on its own -------------------------


def guard(text: Column) -> Column:
    """Null gives the empty string."""
    return F.coalesce(text, F.lit(""))


def lowercase(text: Column) -> Column:
    return F.lower(text)


def strip_urls(text: Column) -> Column:
    return F.regexp_replace(text, URL, " ")


def strip_tags(text: Column) -> Column:
    """Each tag becomes a space; text between tags and entities stay."""
    return F.regexp_replace(text, TAG, " ")


def strip_emoji(text: Column) -> Column:
    return F.regexp_replace(text, EMOJI, " ")


def collapse_repeats(text: Column) -> Column:
    """A run of three or more of one character becomes one; pairs stay."""
    return F.regexp_replace(text, REPEAT, "$1")


def squeeze_whitespace(text: Column) -> Column:
    """Runs of white space become one space; both ends are trimmed."""
    return F.trim(F.regexp_replace(text, f"{WS}+", " "))


def clean_after_nfc(text: Column) -> Column:
    """Steps after NFC: lowercase, links, tags, emoji, repeats, white space.

    Pure JVM expressions, so it also runs inside array lambdas.
    """
    return squeeze_whitespace(
        collapse_repeats(strip_emoji(strip_tags(strip_urls(lowercase(text)))))
    )


def clean_text(text: Column) -> Column:
    """Normalise noisy or obfuscated text; null and empty give ''."""
    return clean_after_nfc(nfc(guard(text)))


def clean_steps(text: Column) -> dict[str, Column]:
    """Every intermediate result of ``clean_text``, each built on the previous one."""
    guarded = guard(text)
    normalised = nfc(guarded)
    lowered = lowercase(normalised)
    no_urls = strip_urls(lowered)
    no_tags = strip_tags(no_urls)
    no_emoji = strip_emoji(no_tags)
    collapsed = collapse_repeats(no_emoji)
    return {
        "guarded": guarded,
        "nfc": normalised,
        "lowered": lowered,
        "no_urls": no_urls,
        "no_tags": no_tags,
        "no_emoji": no_emoji,
        "collapsed": collapsed,
        "cleaned": squeeze_whitespace(collapsed),
    }


# --- splitting ------------------------------------------------------------------


def words(cleaned: Column) -> Column:
    """Words of an already cleaned text (single-space separated); '' gives []."""
    return F.filter(F.split(cleaned, " "), lambda w: w != F.lit(""))


def pieces(text: Column) -> Column:
    """Alternating white-space and token runs of ``text``; null and '' give []."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECES), 1)


def is_whitespace_piece(piece: Column) -> Column:
    return piece.rlike(f"^{WS}")


def whitespace_tokens(text: Column) -> Column:
    """Maximal runs of non-white-space code points, in text order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({NON_WS}+)"), 1)


@F.arrow_udf(ArrayType(IntegerType()))
def token_starts(texts: pa.Array) -> pa.Array:
    """The code-point offset of every white-space token of a text."""
    starts, ends = [], [0]
    for text in texts.to_pylist():
        starts += [token.start() for token in re.finditer(r"\S+", text or "")]
        ends.append(len(starts))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(starts, pa.int32()))


def token_count(text: Column) -> Column:
    return F.size(whitespace_tokens(text))


def char_ngrams(word: Column, n_min: int = 2, n_max: int = 4) -> Column:
    """Space-padded character n-grams of one word, repeats included.

    For p = ' ' + word + ' ' every substring of length k in [n_min, n_max] with
    k <= length(p) is emitted at every start position, so a word of L code points
    gives 3L n-grams with the default lengths and ' a', 'a ', ' a ' for 'a'.
    """
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    # The n-gram is looked at but only its first code point consumed, so n-grams overlap.
    return F.concat(*[F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{k}}}))."), 1) for k in range(n_min, n_max + 1)])


def lexicon_form(piece: Column) -> Column:
    """A cleaned piece with every character outside the lexicon alphabet deleted."""
    return F.regexp_replace(piece, NOT_LEXICON_ALPHABET, "")


def lexicon_forms(token: Column) -> Column:
    """Lexicon forms of a token that has already passed NFC.

    The token is cleaned, split on spaces, and each piece is stripped to the
    lexicon alphabet; a token matches a lexicon word when any form equals it.
    """
    return F.transform(words(clean_after_nfc(token)), lexicon_form)
