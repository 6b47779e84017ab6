"""Column expressions shared by the jobs."""

from rowsmith.functions.text import (
    HEADER_FIRST_FIELD,
    LOADED_FIELDS,
    MIN_FIELDS,
    field,
    format_cogroup_line,
    format_delimited_line,
    line_parts,
    split_fields,
    with_line_parts,
)
from rowsmith.functions.values import (
    DATE_TEXT_FORMAT,
    HIGH,
    HIGH_COUNT_TEXT,
    LOW,
    MAX_AGE,
    age_value,
    checked_key,
    fail_unless,
    fold_case,
    label_by_equality,
    lenient_amount,
    normalize_code,
    normalize_name,
    plain_integer_text,
    signed_int_text,
    strict_amount,
    strict_date,
    strip_space,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "DATE_TEXT_FORMAT", "HEADER_FIRST_FIELD", "HIGH", "HIGH_COUNT_TEXT", "LOADED_FIELDS", "LOW", "MAX_AGE",
    "MIN_FIELDS", "age_value", "checked_key", "fail_unless", "field", "fold_case", "format_cogroup_line",
    "format_delimited_line", "label_by_equality", "lenient_amount", "line_parts", "normalize_code",
    "normalize_name", "plain_integer_text", "signed_int_text", "split_fields", "strict_amount", "strict_date",
    "strip_space", "utc_date", "utc_hour_start", "with_line_parts",
]
