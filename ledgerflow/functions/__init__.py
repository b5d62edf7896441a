"""Column-level functions: reading text-typed values and labelling periods."""

from ledgerflow.functions.parsing import (
    MISSING_PRICE_TEXT,
    PLAIN_DECIMAL_PATTERN,
    PRICE_TYPE,
    SALE_TIME_PATTERN,
    WHOLE_NUMBER_PATTERN,
    calendar_day,
    day_label,
    first_present,
    is_blank,
    list_price,
    month_label,
    nullify_sentinel,
    plain_decimal,
    sale_time,
    whole_number,
)

__all__ = [
    "MISSING_PRICE_TEXT",
    "PLAIN_DECIMAL_PATTERN",
    "PRICE_TYPE",
    "SALE_TIME_PATTERN",
    "WHOLE_NUMBER_PATTERN",
    "calendar_day",
    "day_label",
    "first_present",
    "is_blank",
    "list_price",
    "month_label",
    "nullify_sentinel",
    "plain_decimal",
    "sale_time",
    "whole_number",
]
