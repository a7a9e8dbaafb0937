"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it stays inside whole-stage code generation; nothing runs in Python per row.
"""

from churnlens.functions.predicates import (
    has_customer_id,
    is_cancelled,
    not_cancelled,
    positive_quantity,
)
from churnlens.functions.parsing import customer_id_as_long, parse_month_first
from churnlens.functions.rounding import (
    cents,
    half_even,
    integral_div,
    ratio_half_up,
    scaled_rint,
)
from churnlens.functions.time import ntz_literal, whole_days_between

__all__ = [
    "cents",
    "customer_id_as_long",
    "half_even",
    "has_customer_id",
    "integral_div",
    "is_cancelled",
    "not_cancelled",
    "ntz_literal",
    "parse_month_first",
    "positive_quantity",
    "ratio_half_up",
    "scaled_rint",
    "whole_days_between",
]
