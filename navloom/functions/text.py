"""String normalization functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, initcap, lit, regexp_replace, when

# The characters with Unicode's White_Space property. Spark's built-in trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def title_case(text: Column) -> Column:
    """Capitalize every run of letters: ``switch-in`` becomes ``Switch-In``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is added before each run.
    """
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")
