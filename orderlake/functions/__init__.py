"""Column expressions used across the pipeline; all are built-in Spark
expressions, so they compile into whole-stage generated code."""

from orderlake.functions.nulls import NULL_TOKENS, null_if_token
from orderlake.functions.timestamps import ORDER_TS_FORMAT, parse_order_ts, order_year, order_month
from orderlake.functions.money import (line_gross, line_net, round_money, sum_or_zero,
                                       safe_ratio)
from orderlake.functions.draws import uniform, uniform_int, weighted_choice
from orderlake.functions.ids import format_id

__all__ = [
    "NULL_TOKENS", "null_if_token", "ORDER_TS_FORMAT", "parse_order_ts", "order_year",
    "order_month", "line_gross", "line_net", "round_money", "sum_or_zero", "safe_ratio",
    "uniform", "uniform_int", "weighted_choice", "format_id",
]
