"""Normalisation of manually entered labels such as regions and sales channels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, initcap, lit, regexp_replace, trim, when

UNKNOWN = "Unknown"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NORMALISED_LABEL_PATTERN = r"\A(?!Nan\z)[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"


def trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, including after a hyphen, an apostrophe or a digit.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run. A
    mid-word dotted capital I is replaced first, as it would lowercase to a letter and a non-letter.
    """
    spaced = regexp_replace(regexp_replace(text, r"(?<=\p{L})İ", "i"), r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


def is_blank(text: Column) -> Column:
    """Check whether a label is null, empty, whitespace-only or an exported 'nan' placeholder."""
    may_be_blank = F.ascii(text).isin(0, *map(ord, f"nN{WHITE_SPACE}"))
    return text.isNull() | (
        may_be_blank & trim_whitespace(text).rlike(r"(?i)\A(?:nan)?\z")
    )


def tidy_label(text: Column, usual: Sequence[str] = ()) -> Column:
    """Trim and title-case a label, or return 'Unknown' if it is blank.

    Most labels are already normalised and skip the rewrite. Common normalised labels listed in
    ``usual`` also skip the regex match, even when space-padded, all lowercase or all uppercase.
    """
    fast_path = when(text.isin(*usual, UNKNOWN), text)
    for label in usual:
        if label.isascii() and label.istitle() and label == label.strip() != "Nan":
            fast_path = fast_path.when(
                trim(text).isin(label, label.lower(), label.upper()), label
            )
    return (
        fast_path.when(text.rlike(_NORMALISED_LABEL_PATTERN), text)
        .when(is_blank(text), UNKNOWN)
        .otherwise(title_case(trim_whitespace(text)))
    )


def needs_normalisation(text: Column) -> Column:
    """Check whether :func:`tidy_label` would change the label."""
    return ~text.eqNullSafe(tidy_label(text))
