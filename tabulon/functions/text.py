"""Text expressions: line and word splitting, cleaning and counting, all as built-in array functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve English month names and the four season names; never kept as cleaned words.
MONTHS_AND_SEASONS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
    "summer", "autumn", "winter", "spring",
)

# Punctuation deleted from every token before it is judged.
STRIPPED_PUNCTUATION = ".,;:!?()[]{}"

# Separators of cleaned words: space, tab, newline and carriage return.
WHITESPACE_RUN = "[ \t\n\r]+"


def text_lines(text: Column) -> Column:
    """The pieces of ``text`` between newline characters, empty pieces removed; whitespace-only pieces stay."""
    return F.filter(F.split(text, "\n", -1), lambda line: line != "")


def raw_tokens(line: Column) -> Column:
    """Tokens of a line split on the single space; empty tokens and tokens with an ASCII digit removed."""
    return F.filter(F.split(line, " ", -1), lambda t: (t != "") & ~t.rlike("[0-9]"))


def clean_words(text: Column, min_len: int = 5, stopwords: Iterable[str] = MONTHS_AND_SEASONS,
                punctuation: str = STRIPPED_PUNCTUATION, alphabet: str = "a-z-") -> Column:
    """Lower-case words of ``text`` built only from ``alphabet``, at least ``min_len`` long, not stop words.

    Tokens are split on whitespace runs, lose the listed punctuation and are lower-cased before the test.
    Order and repeats are kept; NULL or blank text gives an empty array.
    """
    stop = list(stopwords)
    tokens = F.transform(F.split(F.coalesce(text, F.lit("")), WHITESPACE_RUN, -1),
                         lambda t: F.lower(F.translate(t, punctuation, "")))
    keep = F.filter(tokens, lambda w: w.rlike(rf"^[{alphabet}]+\z") & (F.length(w) >= min_len) & ~w.isin(stop))
    return keep


def count_char(text: Column, ch: str) -> Column:
    """Occurrences of the single character ``ch`` in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def occurrences(words: Column, term: str | Column) -> Column:
    """How often ``term`` occurs in an array of words."""
    t = F.lit(term) if isinstance(term, str) else term
    return F.size(F.filter(words, lambda w: w == t))
