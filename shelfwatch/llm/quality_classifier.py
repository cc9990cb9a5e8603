"""Document quality grading with ordinal regression on hashed text features.

The model is trained on a bounded sample of rated documents, then scores every document in a single
scan without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.frames import add_struct_fields, text_of
from shelfwatch.llm.ordinal import SparseRows, fit_cumulative_link, sigmoid
from shelfwatch.llm.words import (
    lengths_to_bounds,
    count_by_text,
    hash_strings,
    mix64,
    split_words,
)
from shelfwatch.llm.workers import batch_udf, release_memory
from shelfwatch.sources.storage import materialize_to_parquet

# Feature 0 is trigram repetition, followed by the hash buckets for word shapes, stems and words.
_SHAPES = range(1, 2**16)
_STEMS = range(2**16, 2**30)
_WORDS = range(2**30, 2**31)
# A stem is a fixed-length word prefix, so stemming is language-independent. A stem feature
# saturates at 1 once the stem occurs at least twice and in at least this fraction of the words.
_STEM_LETTERS, _FULL_STEM_SHARE = 5, 0.02
# Scale up frequency features so their weights are regularized less than those of word features.
_SHARE_SCALE = 10
_SHAPE_STEPS = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)
_PUNCTUATION = (
    "".join(char for char in map(chr, range(33, 127)) if not char.isalnum())
    + "“”„«»¿¡…"
)


def _hash_to_bucket(hashes: np.ndarray, buckets: range) -> np.ndarray:
    return buckets.start + hashes % len(buckets)


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Extract word presence and the frequencies of stems, word shapes and repeated trigrams.

    Word features are binary, so a few abusive words are not diluted in a long text. Stems
    generalize to inflections and compounds missing from the training data. Shapes such as
    `Aa,` or `A!!` help detect junk in any language.
    """
    words = split_words(texts)
    text_indices = words.owners
    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_STEPS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_LETTERS)
    has_suffix = (pc.utf8_length(normalized).to_numpy() > _STEM_LETTERS)[words.codes]

    hashes = hash_strings(normalized)[words.codes]
    same_text = text_indices[2:] == text_indices[:-2]
    trigrams = mix64(hashes[:-2] + 3 * hashes[1:-1] + 7 * hashes[2:])[same_text] >> 32
    _, trigram_counts, bounds = count_by_text(
        text_indices[2:][same_text], trigrams, len(texts)
    )
    repeat_text_indices = np.repeat(
        np.arange(len(texts)), np.diff(lengths_to_bounds(trigram_counts - 1)[bounds])
    )

    occurrences = (
        (repeat_text_indices, np.zeros(len(repeat_text_indices), np.uint64)),
        (text_indices, _hash_to_bucket(hash_strings(shapes), _SHAPES)[words.codes]),
        (
            text_indices[has_suffix],
            _hash_to_bucket(hash_strings(stems), _STEMS)[words.codes[has_suffix]],
        ),
        (text_indices, _hash_to_bucket(hashes, _WORDS)),
    )
    columns, counts, bounds = count_by_text(
        *map(np.concatenate, zip(*occurrences)), len(texts)
    )
    lengths = np.repeat(words.counts, np.diff(bounds))
    stem_weights = np.minimum(counts / np.maximum(_FULL_STEM_SHARE * lengths, 2), 1)
    feature_masks = [columns < _SHAPES.stop, columns < _STEMS.stop]
    values = np.select(
        feature_masks, [_SHARE_SCALE * counts / lengths, stem_weights], default=1
    )
    return SparseRows(columns, values, bounds)


@dataclass(frozen=True)
class GradeModel:
    """Ordinal model with ascending `grades`, their `thresholds`, and `weights` for `columns`."""

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return the tail probability P(grade >= g) for each text and each grade g."""
        features = extract_text_features(texts)
        weight_indices = pc.index_in(
            features.columns, pa.array(self.columns, pa.int64())
        ).fill_null(-1)
        model_features = SparseRows(
            weight_indices.to_numpy(), features.values, features.bounds
        )
        scores = model_features.scores(np.append(self.weights, 0))
        scores[np.diff(features.bounds) == 0] = -np.inf
        return np.hstack(
            [np.ones((len(texts), 1)), sigmoid(scores[:, None] - self.thresholds)]
        )


def _sample_training_data(
    docs: DataFrame, ratings: DataFrame, max_rows: int, max_features: int
) -> pa.Table:
    """Collect grades and features for a hash-ordered sample, up to the row and feature limits."""

    def featurize(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        arrays = (features.columns.astype(np.int32), features.values.astype(np.float32))
        list_arrays = [
            pa.ListArray.from_arrays(features.bounds, array) for array in arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    featurize_udf = batch_udf(
        docs.sparkSession, featurize, "columns array<int>, values array<float>"
    )
    valid_ratings = ratings.select(
        "doc_id", F.col("grade").cast("double").alias("grade")
    ).dropna()
    matched_ratings = valid_ratings.join(
        docs.select("doc_id"), "doc_id", "semi"
    ).distinct()
    sampled_ratings = matched_ratings.orderBy(F.xxhash64("doc_id", "grade")).limit(
        max_rows
    )
    sample = materialize_to_parquet(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ratings), "doc_id")
        .withColumn("draw", F.xxhash64("doc_id", "grade", "text"))
        .select("draw", "grade", F.inline(F.array(featurize_udf(text_of())))),
        "rated",
    )
    sizes = sample.select("draw", F.size("columns").alias("size")).distinct()
    sizes = sizes.orderBy("draw").limit(max_rows).toArrow()
    sample_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_features
    ]
    within_limits = (
        F.col("draw") <= int(sample_hashes[-1]) if len(sample_hashes) else F.lit(False)
    )
    return (
        sample.filter(within_limits).dropDuplicates(["draw"]).toArrow().sort_by("draw")
    )


def _fit(sample: pa.Table, penalty: float) -> GradeModel:
    grades, ranks = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(grades, np.zeros(0), np.zeros(0, np.int64), np.zeros(0))
    column_lists = sample["columns"].combine_chunks()
    encoded = column_lists.flatten().dictionary_encode()
    columns = encoded.dictionary.to_numpy()
    values = pc.list_flatten(sample["values"]).to_numpy()
    features = SparseRows(
        encoded.indices.to_numpy(),
        values,
        lengths_to_bounds(column_lists.value_lengths()),
    )
    weights, thresholds = fit_cumulative_link(features, ranks, len(columns), penalty)
    return GradeModel(grades, thresholds, columns[weights != 0], weights[weights != 0])


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 20_000,
    max_features: int = 5_000_000,
    penalty: float = 1.0,
) -> GradeModel:
    """Fit a model on `ratings` (`doc_id` and a numeric `grade`, where higher is better).

    Training uses the full text of a hash-based sample of at most `max_rows` rated documents with at
    most `max_features` features in total, which also bounds the model size. Ratings that contain
    a null or have no matching document are ignored. Duplicate ratings count once, and conflicting
    ratings each count.
    """
    model = _fit(_sample_training_data(docs, ratings, max_rows, max_features), penalty)
    release_memory()
    return model


def _predict_grade(
    spark: SparkSession, model: GradeModel, min_grade: float, min_probability: float
) -> Column:
    if not len(model.grades):
        null_double = F.lit(None).cast("double")
        fields = {
            "expected_grade": null_double,
            "tail_probability": null_double,
            "kept": F.lit(True),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        grades = broadcast_model.value.grades
        tail_probs = broadcast_model.value.tails(texts)
        pass_prob = tail_probs[:, grades >= min_grade].max(axis=1, initial=0)
        columns = [
            tail_probs @ np.diff(grades, prepend=0),
            pass_prob,
            pass_prob >= min_probability,
        ]
        return pa.StructArray.from_arrays(
            columns, ["expected_grade", "tail_probability", "kept"]
        )

    schema = "expected_grade double, tail_probability double, kept boolean"
    return batch_udf(spark, predict_batch, schema)(text_of())


def grade_documents(
    docs: DataFrame, model: GradeModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of `min_grade` or higher) and `kept` columns.

    `kept` is true if that probability is at least `min_probability`. Texts that are null or have no
    words get the lowest grade. Long texts are not truncated, and all rows are preserved, including
    duplicates. A model trained on a single grade always predicts it; a model with no training data
    predicts null and keeps every document. Existing columns with these names are overwritten.
    Empty input produces empty output.
    """
    return add_struct_fields(
        docs, _predict_grade(docs.sparkSession, model, min_grade, min_probability)
    )


def filter_by_grade(
    docs: DataFrame, model: GradeModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `grade_documents` marks as `kept`, without adding columns."""
    return docs.filter(
        _predict_grade(docs.sparkSession, model, min_grade, min_probability)["kept"]
    )
