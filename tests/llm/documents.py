"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
_SYLLABLES = "ka lo mi ne su ta ri po ve du ba ge".split()

# Names that collide with the operators' own columns, plus some that are awkward to reference.
COLLIDING_COLUMNS = (
    "added_fields own_key other_key key key_hash row node count group bucket fences drops verdict "
    "earlier_findings id_key first_number content_hash range place grade draw ids SHAPE a.b "
    "origin base"
).split()


def generate_text(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a document DataFrame from texts, with sequential IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        ((doc_id, text, "xx", "web") for doc_id, text in enumerate(texts)),
    )


LONG_TEXT = generate_text(0, 100_000)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "xx", None),
    (3, " \t\r\n", None, "web"),
    *[(4, generate_text(4), "xx", "web")] * 2,
    (5, generate_text(4), "xx", "web"),
    (5, generate_text(5), "xx", "web"),
    (None, generate_text(5), "xx", "web"),
    (None, "Üñí 🔥 \0 çode", "yy", "web"),
    (-7, LONG_TEXT, "xx", "web"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of `EDGE_CASE_ROWS` plus `COLLIDING_COLUMNS`, each set to its own name."""
    return make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS).withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMNS}
    )


def assert_columns_preserved(result_df: DataFrame) -> None:
    """Assert that all `COLLIDING_COLUMNS` are present with their values unchanged."""
    passthrough_table = result_df.select(
        *(f"`{name}`" for name in COLLIDING_COLUMNS)
    ).toArrow()
    assert {tuple(row.values()) for row in passthrough_table.to_pylist()} == {
        tuple(COLLIDING_COLUMNS)
    }
