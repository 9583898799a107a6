"""Column expressions: lenient parsing, labels and exact aggregates."""

from tripflow.functions.aggregates import exact_mean, exact_sum, float32_sum, log10_positive
from tripflow.functions.parsing import (
    epoch_seconds,
    lenient_number,
    local_date,
    utc_date,
)

__all__ = [
    "epoch_seconds",
    "exact_mean",
    "exact_sum",
    "float32_sum",
    "lenient_number",
    "local_date",
    "log10_positive",
    "utc_date",
]
