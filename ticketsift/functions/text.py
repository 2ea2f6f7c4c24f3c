"""Text column expressions shared by cleaning, features and scoring.

Everything here builds Spark ``Column`` expressions that run inside whole-stage
codegen. The one exception is compatibility decomposition of rare characters
(ligatures, superscripts, Hangul, ...), which Spark SQL has no function for: those
rows, and only those, are passed through a small Arrow-batched Python helper.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 29 characters Python's str.strip() removes (Unicode White_Space plus the
# ASCII file/group/record/unit separators), in code-point order.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A token is a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def ustrip(col: Column | str) -> Column:
    """Strip Unicode whitespace from both ends, like Python's ``str.strip()``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def combine_text_expr(subject: Column | str, body: Column | str) -> Column:
    """strip(strip(subject) + ' ' + strip(body)); null parts count as empty."""
    s = F.col(subject) if isinstance(subject, str) else subject
    b = F.col(body) if isinstance(body, str) else body
    joined = F.concat(ustrip(F.coalesce(s, F.lit(""))), F.lit(" "), ustrip(F.coalesce(b, F.lit(""))))
    return ustrip(joined)


def _fold_char(ch: str) -> str:
    """Compatibility decomposition with combining marks removed."""
    return "".join(x for x in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(x))


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, str, str]:
    """Derive, from the Unicode database, the folds Spark can apply natively.

    Returns (from_chars, to_chars, delete_chars, multi_chars): characters folding
    to exactly one other character, their targets, characters folding to nothing,
    and characters whose fold is longer than one character (rows holding one of
    those need the Python helper).
    """
    src, dst, dele, multi = [], [], [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.normalize("NFKD", ch) == ch and not unicodedata.combining(ch):
            continue
        folded = _fold_char(ch)
        if folded == ch:
            continue
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif folded == "":
            dele.append(ch)
        else:
            multi.append(ch)
    return "".join(src), "".join(dst), "".join(dele), "".join(multi)


def needs_full_fold(text: Column) -> Column:
    """True where the text holds a character whose fold is several characters.

    Deleting those characters with ``translate`` (a hash lookup per character) and
    comparing lengths is far cheaper than a regex class of several hundred ranges.
    """
    return F.length(F.translate(text, _fold_tables()[3], "")) < F.length(text)


@F.pandas_udf(T.StringType())
def _fold_rare(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: None if s is None else _fold_char(s), na_action="ignore")


def fold_accents(lowered: Column) -> Column:
    """NFKD and removal of combining marks of an already lower-cased column.

    One-to-one folds and deletions run as a native ``translate``. Rows holding a
    character with a multi-character fold get the Python helper; every other row
    passes it a null, so only the rare rows cross into Python. ASCII texts stay as they are.
    """
    src, dst, dele, _ = _fold_tables()
    plain = F.octet_length(lowered) == F.length(lowered)
    rare = _fold_rare(F.when(~plain & needs_full_fold(lowered), lowered))
    return F.when(plain, lowered).otherwise(F.coalesce(rare, F.translate(lowered, src + dele, dst)))


def normalize_expr(text: Column | str) -> Column:
    """Lower-case, then compatibility-decompose and drop combining marks."""
    c = F.col(text) if isinstance(text, str) else text
    return fold_accents(F.lower(c))


def tokens_expr(normalized: Column | str) -> Column:
    """Word tokens of a normalized text, in text order; empty array for no tokens."""
    c = F.col(normalized) if isinstance(normalized, str) else normalized
    return F.coalesce(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def terms_expr(tokens: Column | str) -> Column:
    """Unigrams followed by bigrams of neighbouring tokens joined by one space."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    pairs = F.greatest(F.size(t) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(t, 1, pairs), F.slice(t, 2, pairs), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(t, bigrams)
