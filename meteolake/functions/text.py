"""Text cleaning: Unicode-aware stripping, sentence case, defaults and null tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.functions._col import as_col

# Leading or trailing white space of any Unicode kind, including the
# information separators U+001C..U+001F, which Python also strips.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_text(c) -> Column:
    """Remove surrounding Unicode white space; NULL stays NULL.

    ``trim`` only removes ASCII spaces, so a regular expression is used.
    """
    return F.regexp_replace(as_col(c), _EDGE_SPACE, "")


def capitalize(c) -> Column:
    """Sentence case: first character upper case, the rest lower case.

    ``initcap`` would give title case ("Heavy Rain"); this gives "Heavy rain".
    """
    c = as_col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def fill_default(c, default: str = "Unknown") -> Column:
    """Replace NULL by ``default``; a blank value is not NULL and is kept."""
    return F.coalesce(as_col(c), F.lit(default))


def null_tokens(c, tokens=("",)) -> Column:
    """NULL when the text equals one of ``tokens`` exactly, else unchanged."""
    c = as_col(c)
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(tokens) | c.isNull(), c)
