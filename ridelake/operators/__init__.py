"""Reusable DataFrame operators: latest row per key, keyed upsert, global numbering, rule checks."""

from .checks import Rule, evaluate, rules_from_table, with_verdict
from .latest import booking_order, greatest_first, latest_per_key
from .upsert import upsert

__all__ = ["Rule", "evaluate", "rules_from_table", "with_verdict", "booking_order", "greatest_first",
           "latest_per_key", "upsert"]
