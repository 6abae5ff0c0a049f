"""Column-level functions: strict casts of feed text and text normalisation."""

from .casts import (Parsed, any_failure, failure_list, is_blank, lenient_value, limit_text, parse_column,
                    parse_date, parse_decimal, parse_time, typed_columns)
from .text import flag_set, missing_to_null, normal_form, trimmed

__all__ = [
    "Parsed", "any_failure", "failure_list", "is_blank", "lenient_value", "limit_text", "parse_column",
    "parse_date", "parse_decimal", "parse_time", "typed_columns", "flag_set", "missing_to_null",
    "normal_form", "trimmed",
]
