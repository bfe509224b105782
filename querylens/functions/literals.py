"""Literal values in plan text and the shapes that replace them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single-quoted literal: '' and backslash escapes stay inside it.
QUOTED_LITERAL = r"'((?:[^'\\]++|\\.|'')*+)'"
# A double-quoted value inside a condition payload.
DOUBLE_QUOTED_VALUE = r'"([^"]*+)"'
# Plan lines whose payload carries conditions, statements or warnings (matched
# case-sensitively anywhere on the line).
CONDITION_MARKERS = (
    "attached_condition", "Message:", "expanded_query", "original_condition",
    "resulting_condition", "attached", "constant_condition_in_bnl",
)
WORD_CHAR = "[A-Za-z0-9_]"


def literal_shape(v: Column) -> Column:
    """The kind of a literal and the positions of its LIKE wildcards.

    A value starting like a date (dddd-dd-dd) is 'date'. Otherwise the shape is
    an optional leading '%' or '_', the type of the whole value ('intfloat' for
    digits only, 'float' for digits, dots and commas, else 'alpha'), '-perc' and
    '-unders' when the interior holds '%' or '_', and an optional trailing '%'
    or '_'.
    """
    first = F.substring(v, 1, 1)
    last = F.substring(v, -1, 1)
    kind = (
        F.when(v.rlike(r"^[0-9]+\z"), F.lit("intfloat"))
        .when(v.rlike(r"^[0-9.,]+\z"), F.lit("float"))
        .otherwise(F.lit("alpha"))
    )
    inner = v.substr(F.lit(2), F.greatest(F.length(v) - 2, F.lit(0)))
    wild = F.lit(["%", "_"])
    return F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.lit("date")).otherwise(
        F.concat(
            F.when(F.array_contains(wild, first), first).otherwise(F.lit("")),
            kind,
            F.when(inner.contains("%"), F.lit("-perc")).otherwise(F.lit("")),
            F.when(inner.contains("_"), F.lit("-unders")).otherwise(F.lit("")),
            F.when(F.array_contains(wild, last), last).otherwise(F.lit("")),
        )
    )
