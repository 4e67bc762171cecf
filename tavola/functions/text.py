"""Text cleaning that matches the service's JavaScript string handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped by JavaScript's String.prototype.trim: tab, LF, VT,
# FF, CR, every Unicode space separator (Zs, which includes the no-break and
# ideographic spaces), the line and paragraph separators and the BOM.
WHITESPACE = r"[\t\n\u000B\f\r\p{Zs}\u2028\u2029\uFEFF]"
_TRIM_PATTERN = rf"^{WHITESPACE}+|{WHITESPACE}+\z"


def js_trim(c: Column) -> Column:
    """Strip leading and trailing white space as JavaScript does; null-safe.

    Spark's ``trim`` removes only the ASCII space, so it would keep tabs and
    no-break spaces that the service strips.
    """
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def js_lower(c: Column) -> Column:
    """Unicode lower case of each character; null-safe."""
    return F.lower(c)


def normalized_email(c: Column) -> Column:
    """An email as sign-up stores it: trimmed and lower-cased."""
    return js_lower(js_trim(c))


def char_length(c: Column) -> Column:
    """Length in characters, as a VARCHAR(n) limit counts it."""
    return F.char_length(c)
