"""Column-level helpers: typed parameter access, safe ratios, rounding, dates."""

from tracklens.functions.columns import (
    first_non_null,
    pct,
    ratio,
    round_half_away,
)
from tracklens.functions.dates import (
    day_of_micros,
    micros_to_ts,
    week_start,
)
from tracklens.functions.stats import exact_median
from tracklens.functions.params import (
    has_param,
    numeric_param,
    param_entry,
    param_keys,
    param_value,
)

__all__ = [
    "day_of_micros",
    "exact_median",
    "first_non_null",
    "has_param",
    "micros_to_ts",
    "numeric_param",
    "param_entry",
    "param_keys",
    "param_value",
    "pct",
    "ratio",
    "round_half_away",
    "week_start",
]
