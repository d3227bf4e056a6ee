"""Scalar column expressions: casts, time stamps, ids, percentages and formats."""

from pricelens.functions.expressions import (
    drop_metrics, format_amount, format_pct, int_div, is_amount, is_blank, is_digits,
    pct_change, ratio_pct, response_time, rounded_mean, shift_hours, snapshot_id, strip_tags,
    time_label, title_terms, to_amount, to_local_time, truncate_time, truncated_mean,
)
