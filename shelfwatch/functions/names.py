"""Normalize and compare product names."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions import ColumnOrName, to_column


def build_alternation_pattern(words: Sequence[str]) -> str:
    """Build a regex matching any of `words` in lowercase. An empty list matches nothing."""
    return "(?:" + ("|".join(re.escape(word.lower()) for word in words) or "(?!)") + ")"


def search_keyword(name: ColumnOrName) -> Column:
    """Normalize a name to a marketplace search keyword of lowercase letters, digits and spaces."""
    return F.trim(F.regexp_replace(F.lower(name), "[^a-z0-9 ]+", ""))


def clean_name(name: ColumnOrName) -> Column:
    """Lowercase a name and keep only ASCII letters and spaces."""
    return F.regexp_replace(F.lower(name), "[^a-z ]+", "")


def words(name: ColumnOrName) -> Column:
    """Tokenize a lowercased name into distinct runs of ASCII letters."""
    return F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit("[a-z]+"), 0))


def build_match_key(
    cleaned_name: ColumnOrName, stop_words: Sequence[str], retailers: Sequence[str]
) -> Column:
    """Build a product match key from the output of `clean_name`.

    Stop words and spaces are removed. The leftmost retailer name is abbreviated to two uppercase
    letters so that it cannot match the same letters in an ordinary word.
    """
    padded = F.concat(F.lit(" "), cleaned_name, F.lit(" "))
    retailer_pattern = f" ({build_alternation_pattern([name for name in retailers if name not in stop_words])}) "
    name = F.regexp_extract(padded, retailer_pattern, 1)
    start = F.regexp_instr(padded, F.lit(retailer_pattern)) + 1
    abbreviated = F.overlay(
        padded, F.upper(F.substring(name, 1, 2)), start, F.length(name)
    )
    normalized = F.when(padded.rlike(retailer_pattern), abbreviated).otherwise(padded)
    return F.replace(
        F.regexp_replace(
            normalized, f" {build_alternation_pattern(stop_words)}(?= )", ""
        ),
        F.lit(" "),
    )


def trigrams(text: ColumnOrName) -> Column:
    """Return all character trigrams of a string, including duplicates."""
    return F.regexp_extract_all(text, F.lit("(?=(...))"), 1)


def trigram_count(text: ColumnOrName) -> Column:
    """Return the number of character trigrams in a string."""
    return F.greatest(F.length(text) - 2, F.lit(0))


def trigram_score(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Score the trigram similarity of two match keys from 0 to 99; null if either is null.

    Counts each side's trigrams, including duplicates, that occur in the other. Pass materialized
    columns: an expression would be re-evaluated for every trigram.
    """
    left, right = to_column(left), to_column(right)

    def count_matches(source: Column, target: Column) -> Column:
        # Most titles contain their entire keyword, so the per-trigram lookup can be skipped.
        match_count = F.array_size(
            F.filter(trigrams(source), lambda trigram: target.contains(trigram))
        )
        return F.when(target.contains(source), trigram_count(source)).otherwise(
            match_count
        )

    total_matches = count_matches(left, right) + count_matches(right, left)
    max_trigrams = F.greatest(trigram_count(left), trigram_count(right))
    return F.floor(100.0 * total_matches / (0.01 + max_trigrams) / 2).cast("int")
