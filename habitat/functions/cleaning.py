"""Column expressions that clean the raw text of the housing inputs.

Every raw column arrives as the text of a delimited or JSON file. These
helpers turn that text into typed values with native Spark expressions, so
they stay inside whole-stage code generation. Unreadable text always gives
NULL instead of an error, which keeps ANSI mode usable on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, then at most one dot followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Two-digit day, two-digit month, four-digit year.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

PRICE_TYPE = "decimal(15,2)"
RATE_TYPE = "decimal(20,10)"
SURFACE_TYPE = "decimal(10,2)"
LATITUDE_TYPE = "decimal(10,8)"
LONGITUDE_TYPE = "decimal(11,8)"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c: Column | str, data_type: str, comma: bool = True, trim: bool = False) -> Column:
    """Read decimal text as ``data_type``.

    With ``comma`` every comma first becomes a dot (French decimal comma).
    The text must then be an optional sign, digits and at most one dot with
    digits; anything else, or a value too large for the type, gives NULL.
    Extra decimals round half up.
    """
    text = as_column(c)
    if trim:
        text = F.trim(text)
    if comma:
        text = F.translate(text, ",", ".")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def price(c: Column | str = "valeur_fonciere") -> Column:
    """Sale price in euros: decimal comma, cents rounded half up."""
    return decimal_text(c, PRICE_TYPE)


def rate(c: Column | str = "tauxpourmille") -> Column:
    """Rate per thousand with ten decimals, decimal comma."""
    return decimal_text(c, RATE_TYPE)


def number_text(c: Column | str, trim: bool = False) -> Column:
    """Plain decimal text (dot only) as a double, NULL when unreadable."""
    text = as_column(c)
    if trim:
        text = F.trim(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def whole_number(c: Column | str, trim: bool = True) -> Column:
    """Whole number of decimal text: ``3.0`` gives 3, fractions drop toward zero.

    Unreadable text or a value outside the int range gives NULL.
    """
    text = as_column(c)
    if trim:
        text = F.trim(text)
    parsed = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(38,10)"))
    return parsed.try_cast("int")


def strict_date(c: Column | str = "date_mutation") -> Column:
    """A ``dd/MM/yyyy`` date naming a real calendar day, else NULL."""
    text = as_column(c)
    return F.when(text.rlike(DAY_MONTH_YEAR_PATTERN), F.try_to_date(text, "dd/MM/yyyy"))


def pad_code(c: Column | str, width: int = 5) -> Column:
    """Left-pad a code with zeros to ``width``; longer codes are cut; empty gives NULL."""
    text = as_column(c)
    return F.when(text != "", F.lpad(text, width, "0"))


def sale_postal_code(c: Column | str = "code_postal") -> Column:
    """Undo float formatting of a sale postal code: ``1400.0`` gives ``01400``."""
    return pad_code(F.regexp_replace(as_column(c), r"\.0$", ""))


def department_of(postal: Column | str) -> Column:
    """Department code of a postal or INSEE code.

    NULL when shorter than two characters; the first three characters for
    overseas codes starting with 97 or 98; otherwise the first two. Corsican
    codes starting with 20 give ``20``.
    """
    code = as_column(postal)
    return (
        F.when(F.length(code) < 2, F.lit(None).cast("string"))
        .when(code.startswith("97") | code.startswith("98"), F.substring(code, 1, 3))
        .otherwise(F.substring(code, 1, 2))
    )


def department_number(c: Column | str = "num_dep") -> Column:
    """Pad a one-character department number to two; ``2A`` and ``971`` stay whole."""
    code = as_column(c)
    return F.when(F.length(code) < 2, F.lpad(code, 2, "0")).otherwise(code)


def half_up_mean(total: Column, count: Column, data_type: str, scale: int) -> Column:
    """Exact mean ``total / count`` rounded half up to ``scale`` places.

    Dividing the exact decimal sum keeps the result independent of the
    order in which partial sums are merged; a zero count gives NULL. The sum
    is held at 28 digits so the quotient keeps at least ten digits beyond
    ``scale`` and rounds once.
    """
    exact = total.cast(f"decimal(28,{scale})")
    return F.round(F.try_divide(exact, count), scale).cast(data_type)
