"""Column expressions shared by operators: time, money and JSON fields."""

from tillpoint.functions.money import conform_money, money, sum_money
from tillpoint.functions.timefns import (
    day_bounds,
    epoch_millis,
    instant,
    instant_lit,
    truncate,
)

__all__ = [
    "conform_money",
    "day_bounds",
    "epoch_millis",
    "instant",
    "instant_lit",
    "money",
    "sum_money",
    "truncate",
]
