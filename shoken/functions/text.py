"""Unicode text folding as Spark column expressions.

Japanese source text mixes full-width and half-width forms (`１２８０`, `ｸﾚｼﾞｯﾄ`,
ideographic spaces). NFKC compatibility folding is done by the ICU normalizer that
ships with Spark, called through the built-in `reflect` SQL function, so the work
stays in the JVM instead of crossing into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as seen after NFKC folding: ASCII and Unicode separators.
_SPACE = r"[\s\p{Z}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nfkc(c: Column | str) -> Column:
    """NFKC-fold a string column; NULL stays NULL."""
    c = _col(c)
    folded = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(True)
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(folded)


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space, Unicode separators included."""
    return F.regexp_replace(_col(c), rf"^{_SPACE}+|{_SPACE}+$", "")


def collapse_space(c: Column | str) -> Column:
    """Trim, then turn every inner run of white space into one ASCII space."""
    return F.regexp_replace(trim_space(c), rf"{_SPACE}+", " ")


def remove_space(c: Column | str) -> Column:
    """Remove all white space."""
    return F.regexp_replace(_col(c), rf"{_SPACE}+", "")


def has_letter_or_digit(c: Column | str) -> Column:
    """True when the text holds at least one letter or digit (any script)."""
    return _col(c).rlike(r"[\p{L}\p{N}]")
