"""Scalar column expressions shared by the operators."""

from quoteflow.functions.expressions import (
    DECIMAL_TEXT,
    exchange_label,
    fit_decimal,
    latest_by,
    r2,
    uniform,
)
