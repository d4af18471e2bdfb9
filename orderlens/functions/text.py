"""Tokenization helpers for review text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Matches the same tokens before lowercasing, which adds a token-ending combining mark to U+0130.
_RAW_TOKEN_PATTERN = r"[\p{L}\p{N}_&&[^İ]]+[\p{L}\p{N}_]"


def has_text(text: Column | str) -> Column:
    """Check for any character other than a Unicode space. Tabs and line breaks count as text."""
    return F.rlike(text, F.lit(r"[^\p{Zs}]"))


def tokens(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores, keeping accents."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def truncate_to_tokens(text: str, max_tokens: int) -> Column:
    """Truncate a text column to at most ``max_tokens`` tokens, preserving its formatting."""
    tail = F.get(F.split(text, _RAW_TOKEN_PATTERN, max_tokens + 1), max_tokens)
    # Tokens have at least two characters, so the length check skips the split for most texts.
    too_long = (F.length(text) > 2 * max_tokens) & tail.rlike(_RAW_TOKEN_PATTERN)
    return F.when(too_long, F.left(text, F.length(text) - F.length(tail))).otherwise(
        F.col(text)
    )


def text_windows(text: Column | str, max_chars: int) -> Column:
    """Split text at word boundaries into windows of up to ``max_chars`` characters.

    Words longer than the limit are also split. Blank text yields one window containing a space.
    """
    pattern = rf"(?s)\S.{{0,{max_chars - 1}}}(?<=\S)(?!\S)|\S{{{max_chars}}}"
    windows = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.when(~F.rlike(text, F.lit(r"\S")), F.array(F.lit(" "))).otherwise(windows)


def word_bigrams(tokens_col: str) -> Column:
    """Build space-separated bigrams from a token array column."""
    n_bigrams = f"greatest(size(`{tokens_col}`) - 1, 0)"
    return F.expr(
        f"zip_with(slice(`{tokens_col}`, 1, {n_bigrams}), slice(`{tokens_col}`, 2, {n_bigrams}),"
        " (word, following) -> concat(word, ' ', following))"
    )
