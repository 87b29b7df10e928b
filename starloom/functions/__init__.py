"""Column-level functions: cleaning, date parsing, numeric checks and key building.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so that it
stays inside whole-stage code generation.
"""

from starloom.functions.cleaning import (
    clean_text, flatten_newlines, is_missing_token, load_timestamp_text, normalize_missing,
)
from starloom.functions.dates import parse_date_safe, parse_date_strict
from starloom.functions.keys import join_key, surrogate_key
from starloom.functions.numbers import matches_decimal, matches_integer, money_sum

__all__ = [
    "clean_text", "flatten_newlines", "is_missing_token", "load_timestamp_text",
    "normalize_missing", "parse_date_safe", "parse_date_strict", "join_key",
    "surrogate_key", "matches_decimal", "matches_integer", "money_sum",
]
