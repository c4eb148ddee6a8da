"""Number parsing for prices and quantities.

A number is an optional sign, digits with an optional point and fraction (or a
point and fraction) and an optional exponent. Anything else - thousands
separators, currency signs, words, surrounding spaces - is not a number.
Spark's own string casts are more lenient (they trim spaces), so the pattern
is checked first and the cast only runs on cells that pass it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_SHORT_WHOLE = r"^-?[0-9]{1,9}$"

# Prices keep ten decimal places and at most seventeen integer digits.
PRICE_TYPE = "decimal(27,10)"
# Wide enough to tell a whole quantity from a fractional one.
QUANTITY_PROBE_TYPE = "decimal(38,18)"
INT_MIN = -2147483648
INT_MAX = 2147483647


def is_number(col: Column) -> Column:
    """True where the (non-NULL) cell is a number by the pattern above."""
    return F.coalesce(col.rlike(NUMBER_PATTERN), F.lit(False))


def parse_decimal(col: Column, type_name: str = PRICE_TYPE) -> Column:
    """Value rounded half away from zero to the type's scale; NULL for
    non-numbers and for values too large for the type."""
    return F.when(is_number(col), col.try_cast(type_name))


def _quantity_probe(col: Column) -> Column:
    return F.when(is_number(col), col.try_cast(QUANTITY_PROBE_TYPE))


def quantity_is_bad(col: Column) -> Column:
    """True where a numeric quantity is fractional or outside int range.

    Such a value makes a strict loader refuse the whole file; non-numbers are
    not bad, they simply load as NULL."""
    as_double = F.when(is_number(col), col.try_cast("double"))
    out_of_range = (as_double > F.lit(INT_MAX)) | (as_double < F.lit(INT_MIN))
    probe = _quantity_probe(col)
    fractional = probe != F.floor(probe)
    return F.coalesce(out_of_range, F.lit(False)) | F.coalesce(fractional, F.lit(False))


def parse_quantity(col: Column) -> Column:
    """Whole numeric quantity as int ('3.0' is 3); NULL for non-numbers.

    Fractional or out-of-range numbers also give NULL here; callers refuse
    their file with :func:`quantity_is_bad`."""
    probe = _quantity_probe(col)
    return F.when(~quantity_is_bad(col) & probe.isNotNull(), probe.cast("int"))


def quantity_probe(col: Column) -> Column:
    """``struct(value int, bad boolean)`` for a quantity cell.

    ``value`` is the whole number (NULL for non-numbers and bad ones);
    ``bad`` is true for a fractional or out-of-range number. Short whole
    numbers, nearly all cells, need one pattern and one cast."""
    short = F.coalesce(col.rlike(_SHORT_WHOLE), F.lit(False))
    value = F.when(short, col.try_cast("int")).otherwise(parse_quantity(col))
    bad = F.when(short, F.lit(False)).otherwise(quantity_is_bad(col))
    return F.struct(value.alias("value"), bad.alias("bad"))
