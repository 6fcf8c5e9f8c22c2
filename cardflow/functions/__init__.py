"""Column expressions shared by the operators."""

from cardflow.functions.columns import (
    DAY_MICROS,
    TICKS_PER_UNIT,
    branch_phone,
    ticks,
    ticks_to_money,
    customer_phone,
    arrived_days_after,
    delay_days,
    event_date,
    exact_sum,
    half_up_ratio,
    money,
    month_of,
    name_key,
    now_text,
    street_address,
    timeid,
    utc_date,
    year_month_of,
)

__all__ = [
    "DAY_MICROS",
    "TICKS_PER_UNIT",
    "branch_phone",
    "ticks",
    "ticks_to_money",
    "customer_phone",
    "arrived_days_after",
    "delay_days",
    "event_date",
    "exact_sum",
    "half_up_ratio",
    "money",
    "month_of",
    "name_key",
    "now_text",
    "street_address",
    "timeid",
    "utc_date",
    "year_month_of",
]
