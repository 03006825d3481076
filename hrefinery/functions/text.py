"""Text cleaning and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def base_name(path: Column | str) -> Column:
    """Return the text after the last slash, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def format_two_decimals(number: Column | str) -> Column:
    """Format a number to two decimal places with half-even rounding. Null is formatted as ``nan``."""
    value = F.col(number) if isinstance(number, str) else number
    return F.coalesce(
        F.call_function("format_number", value, F.lit("0.00")), F.lit("nan")
    )
