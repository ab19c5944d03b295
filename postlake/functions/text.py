"""Text rules: caption hashtags and mentions, folding, words and emoji.

Hashtags are ``#`` followed by a maximal run of Unicode letters, digits or
``_``; mentions are ``@`` at the start or after a character that is not a
letter, digit or ``_``, followed by a dotted account name.  Both are taken from
the lower-cased text, in order, with repeats.  The patterns run inside the JVM
(``regexp_extract_all``), so extraction stays in whole-stage code generation.
Unicode normalization has no built-in Spark expression; it is the one place a
vectorized pandas UDF is used.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# '#' followed by a maximal run of letters, digits or '_'.
HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"
# '@' not preceded by a letter, digit or '_', then a dotted lower-case name.
MENTION_PATTERN = r"(?<![\p{L}\p{N}_])@([a-z0-9_]+(?:\.[a-z0-9_]+)*)"
# A mention at the start of a text, after any white space.
OPENING_MENTION_PATTERN = r"^[\s\p{Z}]*@([a-z0-9_]+(?:\.[a-z0-9_]+)*)"
# The name in a mention, in any case, and a dotted name wherever it stands.
NAME_PATTERN = r"[A-Za-z0-9_]+(?:\.[A-Za-z0-9_]+)*"
MENTIONED_NAME_PATTERN = rf"(?<=(?<![\p{{L}}\p{{N}}_])@){NAME_PATTERN}"
# A word: a maximal run of letters, combining marks and digits.
WORD_PATTERN = r"([\p{L}\p{M}\p{N}]+)"
# Emoji counted by the lake: single code points in these two blocks.
EMOJI_PATTERN = r"([\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def caption_hashtags(caption) -> Column:
    """The hashtags of a caption, lower-cased, in order, as an array.

    A null caption gives an empty array.
    """
    found = F.regexp_extract_all(F.lower(_col(caption)), F.lit(HASHTAG_PATTERN), 1)
    return F.coalesce(found, F.array().cast("array<string>"))


def caption_mentions(caption) -> Column:
    """The accounts a caption mentions, in order, e-mail addresses ignored."""
    found = F.regexp_extract_all(F.lower(_col(caption)), F.lit(MENTION_PATTERN), 1)
    return F.coalesce(found, F.array().cast("array<string>"))


def replace_matches(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """``text`` with ``new(match)`` in place of each match of ``pattern``; null stays null."""
    between = F.split(text, pattern, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), new)
    joined = F.zip_with(between, found, lambda before, match: F.concat(before, F.coalesce(match, F.lit(""))))
    return F.when(text.isNotNull(), F.array_join(joined, ""))


def _normalizer(form: str):
    @pandas_udf(StringType())
    def normalize(s: pd.Series) -> pd.Series:
        return s.map(
            lambda v: unicodedata.normalize(form, v) if isinstance(v, str) else v
        )

    # Normalization is deterministic, but declaring it otherwise keeps the
    # optimizer from copying the Python call into pushed-down filters and
    # collapsed projections, where it would run again (and inside array
    # lambdas, once per element).  It then runs exactly once per row.
    return normalize.asNondeterministic()


_NFC = _normalizer("NFC")
_NFKC = _normalizer("NFKC")


def _normalized(c, normalize) -> Column:
    """Plain ASCII is in every normal form already, so only other texts go through Python."""
    text = _col(c)
    return F.coalesce(normalize(F.when(text.rlike(r"[^\x00-\x7F]"), text)), text)


def nfc(c) -> Column:
    """Unicode NFC of a text column (null stays null)."""
    return _normalized(c, _NFC)


def nfkc(c) -> Column:
    """Unicode NFKC of a text column (null stays null)."""
    return _normalized(c, _NFKC)


WHITESPACE = r"[\s\p{Z}]"


def trim_whitespace(c) -> Column:
    """Strip white space (tabs, line breaks and Unicode spaces too) at both ends."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def collapse_whitespace(c) -> Column:
    """Trim both ends and turn each inner run of white space into one space."""
    return trim_whitespace(F.regexp_replace(_col(c), f"{WHITESPACE}+", " "))


def normalize_caption(c) -> Column:
    """NFC, lower-case, trimmed, inner white space collapsed; empty gives null."""
    folded = collapse_whitespace(F.lower(nfc(c)))
    return F.nullif(folded, F.lit(""))


def fold_tag(c) -> Column:
    """NFC, trimmed, lower-cased tag; null or empty gives null."""
    folded = F.lower(trim_whitespace(nfc(c)))
    return F.nullif(folded, F.lit(""))


def words(c) -> Column:
    """The words of a text after NFKC and lower-casing, in order."""
    return F.regexp_extract_all(F.lower(nfkc(c)), F.lit(WORD_PATTERN), 1)


def emoji(c) -> Column:
    """The emoji code points of a text, in order."""
    return F.regexp_extract_all(_col(c), F.lit(EMOJI_PATTERN), 1)
