"""Language identification using ranked character n-gram profiles.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent character n-grams of a text or language in rank order. Each document is assigned the
language whose profile has the smallest out-of-place distance from its own.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.frames import add_struct_fields, text_of
from shelfwatch.llm.workers import batch_udf, prepare_workers

UNDETERMINED = "und"
_GAP, _CODE_BITS = ord(" "), 21


@cache
def _build_word_char_table() -> np.ndarray:
    """Build a lookup table that keeps letters and combining marks and maps the rest to a space."""
    code_points = range(sys.maxunicode + 1)
    is_word_char = [unicodedata.category(chr(code))[0] in "LM" for code in code_points]
    return np.where(is_word_char, np.arange(len(code_points)), _GAP).astype(np.int32)


def _extract_ngrams(text: str) -> np.ndarray:
    """Return the character 1- to 3-grams of each word, including its surrounding spaces.

    Each n-gram's code points are packed into a single integer.
    """
    codes = _build_word_char_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )
    is_word_char = codes != _GAP
    codes = codes[np.append(True, is_word_char[1:] | is_word_char[:-1])].astype(
        np.int64
    )
    is_word_char = codes != _GAP
    bigrams = codes[:-1] << _CODE_BITS | codes[1:]
    trigrams = bigrams[:-1] << _CODE_BITS | codes[2:]
    return np.concatenate([codes[is_word_char], bigrams, trigrams[is_word_char[1:-1]]])


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-gram profiles for a set of languages.

    `grams` is sorted. `ranks[g, l]` is the rank of `grams[g]` in `languages[l]`, or -1 if it is not
    among that language's top `size` n-grams.
    """

    size: int
    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score (1 minus the normalized distance).

        `text` must be lowercased and contain at least one letter.
        """
        ngrams, counts = np.unique(_extract_ngrams(text), return_counts=True)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        rows = np.minimum(np.searchsorted(self.grams, profile), len(self.grams) - 1)
        ranks = self.ranks[rows]
        is_ranked = (self.grams[rows] == profile)[:, None] & (ranks >= 0)
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(is_ranked, rank_diffs, self.size).sum(axis=0)
        best_idx = distances.argmin()
        return self.languages[best_idx], 1 - distances[best_idx] / (
            self.size * len(profile)
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = pc.utf8_lower(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            ngrams, counts = pc.value_counts(
                _extract_ngrams(" ".join(texts.to_pylist()))
            ).flatten()
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch(
                [languages, ngrams, counts], ["lang", "gram", "count"]
            )


def fit_language_profiles(
    docs: DataFrame, size: int = 500, max_languages: int = 500
) -> LanguageProfiles:
    """Count n-grams by `lang` and keep the `size` most frequent for each language.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by n-gram length, then by code point. The profiles are broadcast, so
    more than `max_languages` languages raises a ValueError.
    """
    prepare_workers(docs.sparkSession)
    labelled_df = docs.select(
        F.col("lang").cast("string").alias("lang"), text_of().alias("text")
    )
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    top_ngrams = (
        labelled_df.filter(F.isnotnull("lang"))
        .mapInArrow(_count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", F.row_number().over(rank_window).alias("rank"))
        .filter(F.col("rank") <= size)
        .limit(max_languages * size + 1)
        .toArrow()
    )
    languages, columns = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(f"the column lang has more than {max_languages} values")
    ngrams, rows = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[rows, columns] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(size, languages.tolist(), ngrams, ranks)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 (no n-grams in the profile) to 1 (all ranks match).

    The prediction uses the full text and no other column. Null texts and texts without letters get
    `und` with score 0, as do all texts if `profiles` has no languages. Ties are broken by language
    name. All rows are preserved, including duplicates. Existing columns with the same names are
    overwritten, and empty input produces empty output.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict_batch(texts: pa.Array) -> pa.Array:
        model = broadcast_profiles.value
        letter_mask = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        predictions = [
            (
                model.nearest(text)
                if has_letter and model.languages
                else (UNDETERMINED, 0.0)
            )
            for text, has_letter in zip(pc.utf8_lower(texts).to_pylist(), letter_mask)
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    predict_udf = batch_udf(
        docs.sparkSession, predict_batch, "lang_pred string, score double"
    )
    return add_struct_fields(docs, predict_udf(text_of()))
