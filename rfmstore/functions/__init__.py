"""Column expressions shared by every view: day arithmetic, rounding, keys, scores."""

from rfmstore.functions.expressions import (
    INVOICE_TIME_FORMAT,
    SEGMENT_LABELS,
    elapsed_days,
    exact_money,
    exact_money_squared,
    is_weekend,
    money_to_double,
    nan_to_null,
    normalized_customer_key,
    parse_invoice_time,
    quintile_bin,
    round_half_even,
    sample_stddev,
    segment_label,
)
