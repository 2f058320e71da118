"""Column helpers: rounding, decimal fitting, hashed noise and labels.

All helpers return Spark column expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a plain decimal number: optional sign, digits with an
# optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

_TWO_TO_32 = 4294967296.0


def r2(col: Column | str) -> Column:
    """Round to two places with ``floor(100x + 0.5) / 100``.

    The same formula in every engine, so the result does not depend on how an
    engine rounds a binary double that sits on a tie.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    # From 2^52 on a double has no fraction, and 100 times it may not fit an integer.
    return F.when(F.abs(c) < 4503599627370496.0, F.floor(c * 100.0 + 0.5) / 100.0).otherwise(c)


def fit_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Store a number at a fixed decimal scale, half away from zero.

    A value that does not fit the precision becomes null instead of failing
    the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(f"decimal({precision},{scale})")


def uniform(seed: int | Column, code: Column, step: Column, purpose: str) -> Column:
    """A repeatable uniform value in [0, 1) from ``md5('seed:code:step:purpose')``.

    The first 8 hex digits of the digest, read as an unsigned integer and
    divided by 2^32. Unlike ``rand(seed)`` it does not depend on partitioning,
    so the same symbol and step always draw the same number.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat_ws(":", seed_col.cast("string"), code, step.cast("string"),
                               F.lit(purpose)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / _TWO_TO_32


def exchange_label(market: Column) -> Column:
    """Exchange display label: Shenzhen for ``sz``, Shanghai for anything else."""
    return F.when(market == "sz", F.lit("深市")).otherwise(F.lit("沪市"))


def latest_by(order: list[str], value_cols: list[str]) -> Column:
    """Aggregate that keeps the whole row with the greatest ``order`` tuple.

    ``max`` over a struct compares field by field with nulls lowest, and it
    is combined on the map side, so a key holding a large share of the rows
    is reduced before the shuffle.
    """
    return F.max(F.struct(*[F.col(c) for c in order + value_cols]))


FENCE = "_evaluated_in"


def fenced(df):
    """Mark a projection of costly expressions (JSON parsing, regex splits) as evaluated once.

    The optimizer pushes filters below projections and substitutes the
    projected expressions into the filter, so a filter on a decoded column
    would re-parse the raw text once per reference. A partition-id column is
    not deterministic, which keeps later filters above this projection; use
    ``keep_where`` to filter and drop it.
    """
    return df.withColumn(FENCE, F.spark_partition_id())


def keep_where(df, condition: Column):
    """Filter a ``fenced`` DataFrame on already computed columns, then drop the fence."""
    return df.filter(condition & (F.col(FENCE) >= 0)).drop(FENCE)


def exact_sum(col: Column | str) -> Column:
    """Sum as a decimal, so the result does not depend on the order rows are added in.

    A double sum changes in its last bits with partitioning, which can move a
    rounded mean across a tie; a decimal sum cannot.
    """
    c = F.col(col) if isinstance(col, str) else col
    exact = F.try_sum(c.try_cast("decimal(38,10)")).cast("double")
    # A value that no decimal holds leaves the sum to doubles instead of ending the query.
    return F.when(F.max(F.abs(c.cast("double"))) < 1e27, exact).otherwise(F.sum(c.cast("double")))


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-null values from an order-independent decimal sum."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_sum(c) / F.count(c)
