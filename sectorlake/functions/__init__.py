"""Column expressions: amounts, dates, file-name tokens, activity codes."""

from sectorlake.functions.values import (
    amount_text,
    file_name_of,
    is_amount,
    is_date,
    is_int,
    nace_code,
    name_token,
    parse_amount,
    parse_date,
    parse_int,
    quarter_end,
    quarter_label,
    ratio,
    try_amount,
    try_date,
    try_int,
)

__all__ = [
    "amount_text", "file_name_of", "is_amount", "is_date", "is_int", "nace_code",
    "name_token", "parse_amount", "parse_date", "parse_int", "quarter_end",
    "quarter_label", "ratio", "try_amount", "try_date", "try_int",
]
