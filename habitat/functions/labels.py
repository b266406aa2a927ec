"""Display labels computed as column expressions.

The map and the location card show a safety band, a political leaning, an
English ordinal rank, a score out of five and a French euro amount. These
are built with native expressions so labels for every location come out of
one distributed plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from habitat.functions.cleaning import as_column

# Safety bands: rate below the first bound is safe, below the second moderate.
SAFE_BELOW = 2
MODERATE_BELOW = 5

# Vote labels: share above the threshold, share at or below it, unreadable.
VOTE_LABELS = ("Right-leaning", "Left-leaning", "Unknown")
VOTE_THRESHOLD = 50
VOTE_CANDIDATE = "Claire VALMONT"

# Narrow no-break space between thousands, no-break space before the euro sign.
THOUSANDS_SEPARATOR = "\u202f"
CURRENCY_SUFFIX = "\u00a0€"

# Leading number of a share text: optional spaces and sign, digits, optional dot and digits.
LEADING_NUMBER = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)"


def safety_label(rate: Column | str) -> Column:
    """``Safe`` below 2, ``Moderate`` below 5, ``Dangerous`` from 5, ``N/A`` without a rate."""
    r = as_column(rate)
    return (
        F.when(r.isNull(), F.lit("N/A"))
        .when(r < SAFE_BELOW, F.lit("Safe"))
        .when(r < MODERATE_BELOW, F.lit("Moderate"))
        .otherwise(F.lit("Dangerous"))
    )


def leading_share(text: Column | str) -> Column:
    """Read a share such as ``52,3 %``: first comma to dot, then the leading number."""
    t = F.regexp_replace(as_column(text), r"^([^,]*),", "$1.")
    number = F.regexp_extract(t, LEADING_NUMBER, 1)
    return F.when(number != "", number.try_cast("decimal(38,10)"))


def vote_label(
    share_text: Column | str,
    threshold: float = VOTE_THRESHOLD,
    labels: tuple[str, str, str] = VOTE_LABELS,
) -> Column:
    share = leading_share(share_text)
    above, at_or_below, unknown = labels
    return (
        F.when(share.isNull(), F.lit(unknown))
        .when(share > F.lit(threshold).cast("decimal(38,10)"), F.lit(above))
        .otherwise(F.lit(at_or_below))
    )


def ordinal_label(rank: Column | str) -> Column:
    """English ordinal (``1st``, ``12th``, ``22nd``); ``N/A`` for NULL or 0."""
    r = as_column(rank)
    suffix = (
        F.when((r % 100).isin(11, 12, 13), F.lit("th"))
        .when(r % 10 == 1, F.lit("st"))
        .when(r % 10 == 2, F.lit("nd"))
        .when(r % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.when(r.isNull() | (r == 0), F.lit("N/A")).otherwise(F.concat(r.cast("string"), suffix))


def rating_out_of_5(rating: Column | str) -> Column:
    """Rating in hundredths shown out of five; NULL for a missing or zero rating."""
    r = as_column(rating)
    return F.when(r.isNull() | (r == 0), F.lit(None).cast("double")).otherwise(r.cast("double") / 100)


def euro_text(amount: Column | str) -> Column:
    """French euro amount: ``1234.5`` gives ``1 234,50 €``; ``N/A`` when missing."""
    a = F.round(as_column(amount).cast("decimal(38,2)"), 2)
    grouped = F.format_number(a, 2)
    french = F.translate(grouped, ",.", THOUSANDS_SEPARATOR + ",")
    return F.when(a.isNull(), F.lit("N/A")).otherwise(F.concat(french, F.lit(CURRENCY_SUFFIX)))
