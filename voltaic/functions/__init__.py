"""Column helpers: exact decimal rounding, clamping, money, keys and formatting.

Every helper returns a ``Column`` built from Spark built-ins, so expressions
stay inside whole-stage code generation.
"""

from voltaic.functions.numeric import (
    clamp,
    exact,
    exact_mean,
    rounded_ratio,
    round_half_up,
    to_double,
)
from voltaic.functions.money import cents_to_dollars
from voltaic.functions.keys import surrogate_key
from voltaic.functions.text import one_decimal, with_thousands

__all__ = [
    "clamp",
    "exact",
    "exact_mean",
    "rounded_ratio",
    "round_half_up",
    "to_double",
    "cents_to_dollars",
    "surrogate_key",
    "one_decimal",
    "with_thousands",
]
