"""Column-level functions: repairs of dirty text, calendar labels, money."""

from strata.functions.calendar import (
    date_key, month_name, month_start, quarter_label, week_label, weekend_flag,
)
from strata.functions.money import (
    converted_amount, discount_amount, gross_amount, net_amount, normalized_code,
)
from strata.functions.repair import (
    fix_sign, keep_alphanumeric, parse_amount, parse_date, parse_decimal_comma,
    parse_number_word, parse_percent, parse_price, parse_timestamp, parse_with_unit,
    presence_flag, recode, strip_chars,
)

__all__ = [
    "converted_amount", "date_key", "discount_amount", "fix_sign", "gross_amount",
    "keep_alphanumeric", "month_name", "month_start", "net_amount", "normalized_code",
    "parse_amount", "parse_date", "parse_decimal_comma", "parse_number_word",
    "parse_percent", "parse_price", "parse_timestamp", "parse_with_unit",
    "presence_flag", "quarter_label", "recode", "strip_chars", "week_label",
    "weekend_flag",
]
