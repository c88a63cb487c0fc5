"""String expressions with the exact rules the jobs need.

Spark's ``trim`` strips only spaces, and its ``rlike`` searches rather than
matching the whole string, so the helpers below spell the rules out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a whole-string trim removes: every code point <= U+0020.
_CONTROL_OR_SPACE = "[\\x00-\\x20]"
# ASCII whitespace: space, tab, newline, carriage return, form feed, vertical tab.
ASCII_WHITESPACE = "[ \\t\\n\\r\\f\\x0B]"
# Line terminators that '.' does not cross in a whole-string pattern.
_NOT_LINE_TERMINATOR = "[^\\n\\r\\x{85}\\x{2028}\\x{2029}]"


def strip_control(col: Column) -> Column:
    """Remove every character <= U+0020 from both ends."""
    return F.regexp_replace(col, f"^{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+\\z", "")


def split_words(col: Column) -> Column:
    """Words of a name: strip both ends, split on runs of ASCII whitespace.

    A null or blank input gives null (no words); non-ASCII spaces are not
    separators.
    """
    stripped = strip_control(col)
    return F.when(stripped != "", F.split(stripped, f"{ASCII_WHITESPACE}+"))


def split_single_spaces(col: Column) -> Column:
    """Split on every single space, keeping empty tokens."""
    return F.split(col, " ", -1)


def split_whitespace_runs(col: Column) -> Column:
    """Split on runs of whitespace and drop empty tokens."""
    return F.filter(F.split(col, f"{ASCII_WHITESPACE}+"), lambda w: w != "")


def whole_match(col: Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern`` (null stays null)."""
    return col.rlike(f"\\A(?:{pattern})\\z")


def starts_with_letter_line(col: Column, letters: str) -> Column:
    """Whole-string match of one letter class then any non-line-terminator characters."""
    return whole_match(col, f"{letters}{_NOT_LINE_TERMINATOR}*")


def has_non_whitespace(col: Column) -> Column:
    """True when the string holds a character that is not whitespace (Unicode rules)."""
    return F.coalesce(col.rlike("[^\\p{javaWhitespace}]"), F.lit(False))


def strip_hashes_lower(col: Column) -> Column:
    """Lower-case and drop every '#', as the post tokenizers do."""
    return F.replace(F.lower(col), F.lit("#"), F.lit(""))
