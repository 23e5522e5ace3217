"""Column-level helpers: text cleaning, number and date reading, hashed keys."""

from reelhouse.functions.text import (
    collapse_spaces,
    null_if_token,
    split_list,
    unicode_trim,
    upper_one_to_one,
    NULL_TOKENS,
)
from reelhouse.functions.parsing import (
    parse_month_day_year,
    read_integer,
    read_rounded_integer,
    read_whole_number,
    minutes_from_duration,
    seasons_from_duration,
)
from reelhouse.functions.keys import surrogate_key, SURROGATE_NULL

__all__ = [
    "collapse_spaces", "null_if_token", "split_list", "unicode_trim", "upper_one_to_one",
    "NULL_TOKENS", "parse_month_day_year", "read_integer", "read_rounded_integer",
    "read_whole_number", "minutes_from_duration", "seasons_from_duration",
    "surrogate_key", "SURROGATE_NULL",
]
