"""Column expressions shared by the plans: parsing, validation rules, exact rounding."""

from kestrel.functions.numbers import (
    depth_nearest_5, depth_up_5, pct_half_up, round_div_half_up, to_amount,
)
from kestrel.functions.rules import (
    AMOUNT_PATTERN, broken_rules, is_amount, is_digits, is_email, is_person_name,
    is_phone, is_product_name,
)
from kestrel.functions.times import parse_receipt_ts

__all__ = [
    "AMOUNT_PATTERN", "broken_rules", "depth_nearest_5", "depth_up_5", "is_amount",
    "is_digits", "is_email", "is_person_name", "is_phone", "is_product_name",
    "parse_receipt_ts", "pct_half_up", "round_div_half_up", "to_amount",
]
