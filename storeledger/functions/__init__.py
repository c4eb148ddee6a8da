"""Column expressions implementing the loading rules."""

from storeledger.functions.dates import bad_date, date_part_text, parse_calendar_date
from storeledger.functions.numbers import (
    NUMBER_PATTERN,
    is_number,
    parse_decimal,
    parse_quantity,
    quantity_is_bad,
)
from storeledger.functions.text import NULL_TOKENS, null_if_token, trim_spaces

__all__ = [
    "NULL_TOKENS",
    "NUMBER_PATTERN",
    "bad_date",
    "date_part_text",
    "is_number",
    "null_if_token",
    "parse_calendar_date",
    "parse_decimal",
    "parse_quantity",
    "quantity_is_bad",
    "trim_spaces",
]
