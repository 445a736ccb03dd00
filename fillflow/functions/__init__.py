"""Scalar Column functions: times, numbers and text."""

from fillflow.functions.numbers import (
    as_decimal,
    bad_decimal,
    bad_whole,
    half_even_mean,
    money,
    price,
    round_cents,
    whole_number,
)
from fillflow.functions.text import account_from_file, clean_account_id, folder_of, split_csv_line
from fillflow.functions.times import (
    convert_zone,
    format_us_time,
    instant_micros,
    minute_index,
    month_start,
    ntz_micros,
    parse_export_time,
    parse_local,
    time_problem,
    week_start,
)

__all__ = [
    "account_from_file",
    "as_decimal",
    "bad_decimal",
    "bad_whole",
    "clean_account_id",
    "convert_zone",
    "folder_of",
    "format_us_time",
    "half_even_mean",
    "instant_micros",
    "minute_index",
    "money",
    "month_start",
    "ntz_micros",
    "parse_export_time",
    "parse_local",
    "price",
    "round_cents",
    "split_csv_line",
    "time_problem",
    "week_start",
    "whole_number",
]
