"""Fixed-point monetary arithmetic that doesn't depend on row order or partitioning.

Averages of cent values often fall exactly on a half cent, where a sum of doubles could round either way
depending on the order of addition. Prices are therefore summed as integer units (cents or millionths).

Each function takes column names or Spark SQL expressions and returns a SQL string for `F.expr`.
"""

CENTS_SCALE = 2
MICROS_SCALE = 6

# Decimals with at most this many significant digits round-trip through a double without loss.
_SAFE_DIGITS = 15


def to_units(value: str, scale: int) -> str:
    """Convert `value` to integer units of 10^-scale, rounding its shortest decimal form half away from zero.

    For example, 1.005 becomes 101 cents even though the nearest double is just below 1.005. Comparing against
    the double nearest to the rounding midpoint gives this result without formatting the number, provided the
    midpoint has few enough digits. Only larger values fall back to the slower decimal cast.
    """
    factor = 10**scale
    floored = f"floor(abs({value}) * {factor})"
    fast_path = f"bigint(sign({value})) * ({floored} + bigint(abs({value}) >= ({floored} + 0.5D) / {factor}))"
    slow_path = f"bigint(try_cast({value} AS decimal(18, {scale})) * {factor})"
    return f"if(abs({value}) < 1e{_SAFE_DIGITS - scale - 1}, {fast_path}, {slow_path})"


def from_units(units: str, scale: int) -> str:
    """Convert integer units of 10^-scale to a double."""
    return f"(double({units}) / {10**scale})"


def round_cents(value: str) -> str:
    """Round to cents, producing the same double as `round(value, 2)` at a fraction of the cost."""
    return from_units(to_units(value, CENTS_SCALE), CENTS_SCALE)


def exact_sum(units: str) -> str:
    """Sum 64-bit integers as decimals to avoid overflow."""
    return f"sum(cast({units} AS decimal(38, 0)))"


def rounded_quotient(total: str, divisor: str) -> str:
    """Divide an exact sum by a positive integer, rounding half away from zero to an integer."""
    return f"(if({total} < 0, -1, 1) * div(2 * abs({total}) + ({divisor}), 2 * ({divisor})))"
