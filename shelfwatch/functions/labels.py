"""Parse sold counts from marketplace listing labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions import ColumnOrName
from shelfwatch.functions.numbers import number

# Labels are in Indonesian: "terjual" is sold, "rb" is thousand, and decimals use a comma.
_PLAIN_SOLD_PATTERN = r"(\d+)\+? terjual"
_ANY_SOLD_PATTERN = r"(\d+)(?:,(\d+))?(rb)?"


def sold_count(titles: ColumnOrName) -> Column:
    """Extract the count from the first label like `40 terjual` or `100+ terjual`; null if none."""
    return number(F.regexp_extract(F.array_join(titles, "\n"), _PLAIN_SOLD_PATTERN, 1))


def extract_sold_label(titles: ColumnOrName) -> Column:
    """Return the first label containing `terjual` (case-insensitive), in lowercase."""
    lowercase_titles = F.transform(titles, lambda title: F.lower(title))
    return F.get(F.filter(lowercase_titles, lambda title: title.contains("terjual")), 0)


def sold_estimate(label: ColumnOrName) -> Column:
    """Whole units in a `sold_label`, thousands included: `2,5rb terjual` is 2500."""
    whole, fraction, suffix = (
        F.regexp_extract(label, _ANY_SOLD_PATTERN, group) for group in (1, 2, 3)
    )
    digits = F.when(suffix == "", whole).otherwise(
        F.concat(whole, F.rpad(fraction, 3, "0"))
    )
    return number(F.regexp_replace(digits, r"^0+(?=\d)", ""))
