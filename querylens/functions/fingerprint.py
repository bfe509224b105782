"""Literal-free statement fingerprints.

Statements that differ only in their literals (numbers, strings, IN-list
lengths) share a fingerprint, and the first 16 hex digits of its MD5 name the
query class. Every step is one JVM regular expression; quantifiers are
possessive so IN lists of thousands of items and literals of tens of thousands
of characters cannot exhaust the regex engine's stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quoted tokens: an unterminated one runs to the end of the text.
SINGLE_QUOTED = r"'(?:[^'\\]++|\\.?|'')*+(?:'|\z)"
DOUBLE_QUOTED = r'"(?:[^"\\]++|\\.?|"")*+(?:"|\z)'
BACKTICKED = r"`[^`]*+(?:`|\z)"
COMMENT = r"/\*.*?(?:\*/|\z)|-- [^\n]*+|#[^\n]*+"

# Step 1: scanning left to right, keep quoted text and drop comments.
_DROP_COMMENTS = f"(?s)({SINGLE_QUOTED}|{DOUBLE_QUOTED}|{BACKTICKED})|{COMMENT}"
# Step 2: every single- or double-quoted string becomes '?'. Quotes inside a
# backticked name are part of the name: all three kinds get a mark, and the
# mark behind a backticked name is taken off again.
_MARK = "\u0001"
_STRINGS = f"(?s)({BACKTICKED})|{SINGLE_QUOTED}|{DOUBLE_QUOTED}"
# Step 4: whole-word decimal numbers (fraction and exponent optional) and hex numbers.
_NUMBERS = r"(?=[0-9])(?<![a-z0-9_])(?:0x[0-9a-f]++|[0-9]++(?:\.[0-9]*+)?(?:e[+-]?[0-9]++)?)(?![a-z0-9_])"
# Step 5: a parenthesised list of only '?' items, then runs of such lists.
_PLACEHOLDER_LIST = r"\(\s*+\?(?:\s*+,\s*+\?)*+\s*+\)"
_REPEATED_LISTS = r"\(\?\+\)(?:\s*+,\s*+\(\?\+\))++"
# White space other than a single blank, which stays as it is.
_WIDE_SPACE = r"\s{2,}+|[^\S ]"


def _where(found: Column, text: Column, changed: Column) -> Column:
    """``changed`` only for texts that hold what it looks for; searching for a few characters costs far less."""
    return F.when(found, changed).otherwise(text)


def fingerprint(sql_text: Column) -> Column:
    comments = sql_text.contains("/*") | sql_text.contains("-- ") | sql_text.contains("#")
    s = _where(comments, sql_text, F.regexp_replace(sql_text, _DROP_COMMENTS, "$1"))
    s = F.regexp_replace(s, _STRINGS, f"$1{_MARK}")
    s = F.replace(F.regexp_replace(s, f"({BACKTICKED}){_MARK}", "$1"), F.lit(_MARK), F.lit("?"))
    s = F.lower(s)
    s = F.regexp_replace(s, _NUMBERS, "?")
    s = F.regexp_replace(s, _PLACEHOLDER_LIST, "(?+)")
    s = F.regexp_replace(s, _REPEATED_LISTS, "(?+)")
    s = F.trim(F.regexp_replace(s, _WIDE_SPACE, " "))
    return F.trim(F.regexp_replace(s, r";\z", ""))


def class_id(fp: Column) -> Column:
    """First 16 hex digits, upper-case, of the MD5 of the fingerprint's UTF-8 bytes."""
    return F.upper(F.substring(F.md5(fp), 1, 16))
