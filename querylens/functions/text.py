"""Names, flags and versions of server settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Major versions the review supports (MySQL and Percona, then MariaDB).
SUPPORTED_MAJOR_VERSIONS = ("5.6", "5.7", "8.0", "10.4", "10.5", "10.6")


def clean_name(c: Column) -> Column:
    """Setting name with every blank (space or tab) removed, lower-cased."""
    return F.lower(F.regexp_replace(c, "[ \t]", ""))


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(c, "^[ \t]+|[ \t]+$", "")


def is_on(c: Column) -> Column:
    """True for '1' or 'ON' in any case; false otherwise, NULL included."""
    return F.coalesce(F.upper(c).isin("1", "ON"), F.lit(False))


def flag(c: Column) -> Column:
    """Three-valued boolean: '1'/'ON' true, '0'/'OFF' false, else NULL (blanks trimmed)."""
    u = F.upper(strip_blanks(c))
    return F.when(u.isin("1", "ON"), F.lit(True)).when(u.isin("0", "OFF"), F.lit(False))


def norm_on_off(c: Column) -> Column:
    """'ON'/'OFF' in any case become '1'/'0'; other values are kept."""
    u = F.upper(c)
    return F.when(u == "ON", F.lit("1")).when(u == "OFF", F.lit("0")).otherwise(c)


def major_version(innodb_version: Column) -> Column:
    """Text up to (not including) the second '.', whole text if it has fewer dots."""
    return F.substring_index(innodb_version, ".", 2)


def is_mariadb(version: Column) -> Column:
    return F.coalesce(F.lower(version).contains("mariadb"), F.lit(False))
