"""Scalar column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice times are exported as wall-clock text without a zone.
INVOICE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

MICROS_PER_DAY = 86_400_000_000

# Segment labels by total RFM score (3..15): 12 and above, 9 to 11, 6 to 8, below 6.
SEGMENT_LABELS = ("Champions", "Loyal", "At Risk", "Lost")

# Money is held as exact integer units of a ten-thousandth of a pound (prices are
# given to the penny, so every line amount is a whole number of units) and summed
# as decimals: sums then do not depend on the order in which partitions are
# combined, cannot overflow, and avoid any per-row text conversion.
MONEY_SCALE = 10_000.0
MONEY_TYPE = "decimal(38,0)"

# Invoice time text as exported: 2024-12-09 14:16:00.
INVOICE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; Spark orders NaN above every number, so ``NaN > 0`` is true."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_invoice_time(text: str | Column) -> Column:
    """Invoice time text -> ``timestamp_ntz``; null stays null, anything else stops the job.

    The text is read as wall-clock time, so no session time zone or daylight
    shift is applied.  The layout is checked with a regular expression and the
    value converted by Spark's native cast (much cheaper per row than a
    pattern-based parser); an impossible date fails the cast.  A value in
    another form raises an error naming it, with and without ANSI mode.
    """
    text = _col(text)
    ts = F.when(text.rlike(INVOICE_TIME_PATTERN), text.cast("timestamp_ntz"))
    return F.when(
        text.isNotNull() & ts.isNull(),
        F.raise_error(F.concat(F.lit("invalid invoice time: "), text)),
    ).otherwise(ts).cast("timestamp_ntz")


def normalized_customer_key(number: str | Column) -> Column:
    """Numeric customer number -> text key: truncated to an integer, plain decimal.

    ``13085.0`` becomes ``"13085"``.  Null and NaN give null.
    """
    number = _col(number)
    return F.when(number.isNotNull() & ~F.isnan(number), number.cast("long").cast("string"))


def is_weekend(ts: str | Column) -> Column:
    """True on Saturday or Sunday; a null time is not a weekend."""
    return F.coalesce(F.weekday(_col(ts)) >= 5, F.lit(False))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored.

    23:00 to 01:00 the next day is 0 days, and one hour backwards is -1.  This
    is neither ``datediff`` (which counts midnights) nor a truncating difference.
    """
    micros = elapsed_micros(start, end)
    floored = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.call_function("div", floored, F.lit(MICROS_PER_DAY)).cast("long")


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` of two zone-less timestamps.

    Subtracting ``timestamp_ntz`` values gives an exact day-time interval with
    no time zone involved; ``timestamp_diff`` would first convert both values
    to the session time zone, so a daylight-saving change between them would
    shift the result by an hour.
    """
    delta = _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")
    days = F.extract(F.lit("DAY"), delta).cast("long")
    hours = F.extract(F.lit("HOUR"), delta).cast("long")
    minutes = F.extract(F.lit("MINUTE"), delta).cast("long")
    seconds = F.extract(F.lit("SECOND"), delta)
    whole_minutes = (days * 24 + hours) * 60 + minutes
    return whole_minutes * F.lit(60_000_000) + (seconds * F.lit(1_000_000)).cast("long")


def round_half_even(x: str | Column, digits: int) -> Column:
    """Scale by 10**digits, round half to even in double arithmetic, scale back.

    1.015 becomes 1.01, as the value is really 1.01499999...; Spark's ``round`` and
    ``bround`` work in decimal and would give 1.02.
    """
    scale = float(10**digits)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def money_units(amount: str | Column) -> Column:
    """A money amount in whole units of 1/10000 pound (long)."""
    return F.rint(_col(amount).cast("double") * F.lit(MONEY_SCALE)).cast("long")


def exact_money(amount: str | Column) -> Column:
    """A money amount as exact decimal units, ready to be summed."""
    return money_units(amount).cast(MONEY_TYPE)


def exact_money_squared(amount: str | Column) -> Column:
    """Square of a money amount in exact decimal units, for mergeable variance sums."""
    units = money_units(amount).cast(MONEY_TYPE)
    return (units * units).cast(MONEY_TYPE)


def money_to_double(total: str | Column) -> Column:
    """Exact money units (a sum of ``exact_money``) back to pounds as a double."""
    return _col(total).cast("double") / F.lit(MONEY_SCALE)


def money_squared_to_double(total: str | Column) -> Column:
    """Exact squared units (a sum of ``exact_money_squared``) back to pounds squared."""
    return _col(total).cast("double") / F.lit(MONEY_SCALE * MONEY_SCALE)


def sample_stddev(n: str | Column, total: str | Column, total_sq: str | Column) -> Column:
    """Sample standard deviation from a count, an exact sum and an exact sum of squares.

    The sums are exact decimals, so the result does not depend on how lines were
    partitioned or in which batches they arrived.  The squared deviations are taken
    in decimals too, so equal lines give exactly 0 however large they are; only
    sums beyond 38 digits fall back to doubles.  One value gives 0.
    """
    total, total_sq = _col(total), _col(total_sq)
    count = _col(n).cast("decimal(18,0)")
    exact = F.try_subtract(F.try_multiply(total_sq, count), F.try_multiply(total, total))
    n = _col(n).cast("double")
    rough = total_sq.cast("double") * n - total.cast("double") * total.cast("double")
    spread = F.coalesce(exact.cast("double"), rough) / F.lit(MONEY_SCALE * MONEY_SCALE)
    var = spread / (n * (n - F.lit(1.0)))
    return F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).when(n == 1, F.lit(0.0))


def quintile_bin(rank: str | Column, n: str | Column, bins: int = 5) -> Column:
    """Bin of a 1-based rank among ``n`` under linearly interpolated quantile edges.

    Bins are right-closed and the first one includes the minimum, which gives
    ``max(1, ceil(bins * (r - 1) / (n - 1)))`` for ``n >= 2`` and 1 for ``n = 1``.
    With 7 ranks this yields 1,1,2,3,4,5,5 where ``ntile(5)`` would yield
    1,1,2,2,3,4,5.
    """
    r = _col(rank).cast("long")
    n = _col(n).cast("long")
    numerator = F.lit(bins) * (r - 1) + n - 2
    wide = F.greatest(F.lit(1).cast("long"), F.call_function("div", numerator, n - 1))
    return F.when(r.isNull() | n.isNull(), F.lit(None).cast("long")).when(
        n <= 1, F.lit(1).cast("long")
    ).otherwise(wide.cast("long"))


def segment_label(score: str | Column) -> Column:
    """Champions for 12 or more, Loyal 9-11, At Risk 6-8, otherwise Lost; null stays null."""
    s = _col(score)
    champions, loyal, at_risk, lost = SEGMENT_LABELS
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s >= 12, F.lit(champions))
        .when(s >= 9, F.lit(loyal))
        .when(s >= 6, F.lit(at_risk))
        .otherwise(F.lit(lost))
    )
