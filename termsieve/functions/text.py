"""Text normalization and tokenization functions shared by all jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_CATEGORY = "Unknown"
MIN_TERM_LENGTH = 2

# Punctuation that delimits tokens. Whitespace and digits are the only other separators.
DELIMITERS = "()[]{}.!?,;:+=-_\"'`~#@&*%€$§\\/"

# Regex character class bodies. The three explicit digit ranges cover scripts that are newer
# than Java 17's Unicode tables.
WHITESPACE = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
DIGITS = r"\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}"
SEPARATORS = f"[ {re.escape(DELIMITERS)}][{WHITESPACE}{DIGITS}]"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    space = f"[{WHITESPACE}]"
    return F.regexp_replace(
        text, rf"\A{space}+|{space}(?<!{space}{{2}}){space}*+\z", ""
    )


def text_or_empty(value: Column) -> Column:
    """Cast a value to string, replacing null with an empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def clean_category(value: Column, default: str = UNKNOWN_CATEGORY) -> Column:
    """Strip a category and replace null with ``default``, preserving case and empty strings."""
    return F.coalesce(strip(value.cast("string")), F.lit(default))


def casefold(text: Column) -> Column:
    """Apply full Unicode case folding, e.g. ß to ss, ﬁ to fi and ς to σ. Null becomes empty.

    ``lower`` does not apply these mappings, so this calls the ICU library bundled with Spark. The
    call does not support codegen and blocks predicate pushdown: filter first, and project the
    result into its own column so that downstream expressions can still use codegen.
    """
    use_default_mapping = F.lit(True)
    return F.java_method(
        F.lit("com.ibm.icu.lang.UCharacter"),
        F.lit("foldCase"),
        text_or_empty(text),
        use_default_mapping,
    )


def split_tokens(folded_text: Column, min_length: int = 1) -> Column:
    """Extract tokens of at least ``min_length`` code points, preserving order and duplicates."""
    if min_length < 1:
        raise ValueError(f"min_length must be at least 1, not {min_length}")
    # Listing a-z and the ASCII space first avoids Unicode class lookups for most characters.
    token_pattern = f"[a-z[^{SEPARATORS}]]{{{min_length},}}"
    return F.regexp_extract_all(folded_text, F.lit(token_pattern), 0)


def is_single_token(word: Column, min_length: int = 1) -> Column:
    """Check whether ``word`` has at least ``min_length`` code points and no separators."""
    return (F.length(word) >= min_length) & ~word.rlike(f"[{SEPARATORS}]")


def join_words(words: Column | str) -> Column:
    """Join an array of words into a space-separated string."""
    return F.array_join(words, " ")
