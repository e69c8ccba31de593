"""Column expressions for cleaning manually entered labels and flags."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    initcap,
    lit,
    lower,
    nullif,
    split,
    substr,
    transform,
    translate,
    when,
)

from profitloom.functions import ColumnOrName, as_column

# The characters with the Unicode White_Space property, as a string and as a regex class.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Placeholders that spreadsheets and data tools write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def strip_to_null(text: ColumnOrName) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def normalize_label(text: ColumnOrName) -> Column:
    """Strip and lowercase a label so that comparisons ignore case and surrounding whitespace."""
    return lower(strip(text))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each sequence of letters, so ``add-ons`` becomes ``Add-Ons``."""
    tokens = split(text, r"(?<=\P{L})")
    capitalized = transform(
        tokens,
        lambda token: concat(initcap(token.substr(1, 1)), lower(substr(token, lit(2)))),
    )
    return array_join(capitalized, "")


def marker_to_null(text: ColumnOrName) -> Column:
    """Return null for text that exactly matches a missing-value marker such as ``N/A``."""
    text = as_column(text)
    return when(~text.isin(*MISSING_MARKERS), text)


def strict_flag(text: ColumnOrName) -> Column:
    """Parse exactly ``True`` or ``False`` as a boolean; anything else returns null."""
    text = as_column(text)
    return when(text == "True", True).when(text == "False", False)


def lenient_flag(text: ColumnOrName) -> Column:
    """Parse ``true``, ``1`` or ``yes`` (case-insensitive) as true, and everything else as false."""
    return coalesce(as_column(text).rlike(r"(?i)\A(?:true|1|yes)\z"), lit(False))
