"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation on the JVM.
"""

from querylens.functions.fingerprint import class_id, fingerprint
from querylens.functions.literals import literal_shape
from querylens.functions.numbers import (
    decimal_seconds_to_us,
    hundredths_text,
    r2_hundredths,
    whole_number,
)
from querylens.functions.text import (
    SUPPORTED_MAJOR_VERSIONS,
    clean_name,
    flag,
    is_mariadb,
    is_on,
    major_version,
    norm_on_off,
    strip_blanks,
)

__all__ = [
    "SUPPORTED_MAJOR_VERSIONS", "class_id", "clean_name", "decimal_seconds_to_us",
    "fingerprint", "flag", "hundredths_text", "is_mariadb", "is_on", "literal_shape",
    "major_version", "norm_on_off", "r2_hundredths", "strip_blanks", "whole_number",
]
