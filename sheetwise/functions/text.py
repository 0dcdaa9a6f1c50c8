"""Text normalisation as native Spark column expressions.

Every function here takes and returns a ``Column`` and runs inside the JVM (whole-stage
codegen where Spark supports it, higher-order functions otherwise), so cleaning a name
column costs no Python round trip.

Definitions used throughout:

* *word split*: split on space, tab, line feed and carriage return (plus optional extra
  separator characters), trim each piece of Unicode white space at both ends, and drop
  empty pieces.  A no-break space inside a word stays.
* *fold*: replace each character by the first code point of its canonical (NFD)
  decomposition, so ``ñ`` becomes ``n`` while ``ø`` and ``ß`` stay.
* *ASCII lower*: lowercase ``A``-``Z`` only.
"""

from __future__ import annotations

import re
import string
import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four separator characters of a word split.
WORD_SEPARATORS = " \t\n\r"
# Unicode white space, as a Java regular-expression class.
UNICODE_SPACE = r"\p{IsWhite_Space}"
# Matches a text that holds anything else.
NOT_BLANK = r"\P{IsWhite_Space}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """``(from, to)`` strings for ``translate``: every code point whose NFD form differs
    from itself, mapped to the first code point of that form.  Generated from the Python
    Unicode database rather than written out."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd != ch and nfd[0] != ch:
            src.append(ch)
            dst.append(nfd[0])
    return "".join(src), "".join(dst)


def fold_python(text: str) -> str:
    """Python equivalent of :func:`fold_accents`, used by tests and small helpers."""
    return "".join(unicodedata.normalize("NFD", ch)[0] for ch in text)


def words(c: Column | str, extra_separators: str = "") -> Column:
    """Array of words (see module docstring); null in, null out."""
    pattern = "[" + re.escape(WORD_SEPARATORS + extra_separators) + "]"
    pieces = F.split(_col(c), pattern)
    trimmed = F.transform(
        pieces,
        lambda p: F.regexp_replace(p, f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", ""),
    )
    return F.filter(trimmed, lambda p: p != F.lit(""))


def squish(c: Column | str, extra_separators: str = "") -> Column:
    """Words joined by single spaces; a white-space-only text gives ``""``.

    Equal to joining :func:`words`, but done with two regular-expression replacements
    (no arrays): a run of white space (and extra separators) that holds a separator
    becomes one space, and such runs are removed at both ends.  A white-space run without
    a separator, such as a no-break space inside a word, is kept."""
    extra = re.escape(extra_separators)
    run = f"[{UNICODE_SPACE}{extra}]"
    sep = "[" + re.escape(WORD_SEPARATORS) + extra + "]"
    inner = F.regexp_replace(_col(c), f"{run}*{sep}{run}*", " ")
    return F.regexp_replace(inner, f"^{run}+|{run}+$", "")


def unicode_trim(c: Column | str) -> Column:
    """Trim Unicode white space at both ends (``trim`` alone strips only spaces)."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def is_blank(c: Column | str) -> Column:
    """True for null or for text made only of Unicode white space."""
    return _col(c).isNull() | _col(c).rlike(f"^{UNICODE_SPACE}*$")


def fold_accents(c: Column | str) -> Column:
    """Each character replaced by the first code point of its NFD decomposition."""
    src, dst = fold_table()
    return F.translate(_col(c), src, dst)


def ascii_lower(c: Column | str) -> Column:
    """Lowercase ``A``-``Z`` only; other letters (``Ø``, ``É``) are left as they are."""
    return F.translate(_col(c), string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(c: Column | str) -> Column:
    """Uppercase ``a``-``z`` only."""
    return F.translate(_col(c), string.ascii_lowercase, string.ascii_uppercase)


def normalize_text(c: Column | str, extra_separators: str = ",", upper: bool = False) -> Column:
    """Squish (splitting also on ``extra_separators``), fold accents, then ASCII case."""
    folded = fold_accents(squish(c, extra_separators))
    return ascii_upper(folded) if upper else ascii_lower(folded)


def replace_chars(c: Column | str, chars: str, to: str) -> Column:
    """Replace each of ``chars`` by the single character ``to`` (for example ``"`` by ``'``)."""
    return F.translate(_col(c), chars, to * len(chars))


def char_lower(c: Column | str) -> Column:
    """Lowercase each character on its own, keeping one character per character.

    ``lower`` on a whole string applies the final-sigma rule and expands ``İ`` to two code
    points; mapping those two capitals first keeps the per-character result."""
    return F.lower(F.translate(_col(c), "İΣ", "iσ"))


def word_prefixes(word_array: Column, n: int = 2) -> Column:
    """First ``n`` characters of each word, each lowercased on its own."""
    return F.transform(word_array, lambda w: char_lower(F.substring(w, 1, n)))


def prefix_key(c: Column | str, n: int = 2, separator: str = "") -> Column:
    """Blocking key: the first ``n`` lowercased characters of each word, joined."""
    return F.array_join(word_prefixes(words(c), n), separator)


def initials(c: Column | str, extra_separators: str = ",") -> Column:
    """Array of each word's first character, lowercased."""
    return word_prefixes(words(c, extra_separators), 1)


def tidy_delimiters(c: Column | str, after_comma: bool = True) -> Column:
    """Collapse runs of two or more spaces to one, drop a space before a comma and,
    optionally, one after it.  Other white space is untouched and nothing is trimmed."""
    out = F.regexp_replace(_col(c), " {2,}", " ")
    out = F.replace(out, F.lit(" ,"), F.lit(","))
    if after_comma:
        out = F.replace(out, F.lit(", "), F.lit(","))
    return out


def clean_name_key(c: Column | str) -> Column:
    """Matching key of an already tidied name: commas to spaces, accents folded, ``A``-``Z``
    lowercased.  Runs of spaces are kept, so tidy the name first.  Blank names give null."""
    col = _col(c)
    key = ascii_lower(fold_accents(F.translate(col, ",", " ")))
    return F.when(~is_blank(col), key)


def unsigned_long(c: Column | str) -> Column:
    """Text trimmed of spaces and read as a non-negative 64-bit integer.

    Digits only (leading zeros allowed); signs, decimal points, junk, empty text and values
    of 2^63 and above give null."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))
