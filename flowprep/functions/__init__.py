"""Column-level helpers: warehouse SQL functions expressed as native Spark expressions."""

from flowprep.functions.scalar import (
    array_append_value,
    as_of,
    case_bands,
    cast_as,
    concat_text,
    date_shift,
    decode,
    extract_part,
    generate_series,
    ilike,
    json_contains,
    json_get,
    lit_timestamp_utc,
    month_start_utc,
    nvl,
    nvl2,
    parse_date,
    safe_ratio,
    to_char,
    to_number,
    utc_date,
)

__all__ = [
    "array_append_value",
    "as_of",
    "case_bands",
    "cast_as",
    "concat_text",
    "date_shift",
    "decode",
    "extract_part",
    "generate_series",
    "ilike",
    "json_contains",
    "json_get",
    "lit_timestamp_utc",
    "month_start_utc",
    "nvl",
    "nvl2",
    "parse_date",
    "safe_ratio",
    "to_char",
    "to_number",
    "utc_date",
]
