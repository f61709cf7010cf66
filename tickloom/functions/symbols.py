"""Validation and trimming of stock symbols."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SAFE_SYMBOL_PATTERN = "[A-Z0-9]{1,20}"

# Every character with the Unicode property White_Space. The byte order mark is not one of them.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def is_safe_symbol(symbol: Column) -> Column:
    """Check whether the symbol is safe to use in a path, URL or table name."""
    return symbol.rlike(rf"\A{SAFE_SYMBOL_PATTERN}\z")


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | (strip(text) == "")
