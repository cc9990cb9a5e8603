"""Accessors for the tables in a corpus directory and their associated tokenizers."""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.bpe import BytePairCode
from shelfwatch.llm.decontamination import Benchmark
from shelfwatch.llm.tokenization import Vocabulary

TOXIC, JUNK, CLEAN = 0, 1, 2


@dataclass(frozen=True)
class Corpus:
    """Tables stored as `<folder>/<name>.parquet`. `tokenizers` defaults to `$TOKENIZER_DIR`."""

    spark: SparkSession
    folder: str
    tokenizers: str | None = None

    @property
    def documents(self) -> DataFrame:
        """Text documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._table("documents")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: `page_id`, `url` and `html`."""
        return self._table("pages")

    @property
    def benchmark(self) -> Benchmark:
        """Evaluation items that must not appear in training data: `item_id` and `text`."""
        return Benchmark(self._table("benchmark"))

    @property
    def ratings(self) -> DataFrame:
        """One `grade` per `doc_id` from the `labels` table; null if the flags are inconclusive."""
        toxic, quality = F.col("toxic"), F.col("quality")
        grade = F.when(toxic == 1, TOXIC).when(quality == 0, JUNK)
        grade = grade.when((toxic == 0) & (quality == 1), CLEAN)
        return self._table("labels").select("doc_id", grade.alias("grade"))

    @property
    def byte_vocabulary(self) -> Vocabulary:
        """Lossless byte-level BPE vocabulary; id 0 is the end-of-document token."""
        return self._vocabulary("byte_bpe_50k.json", end_id=0)

    @property
    def byte_pair_code(self) -> BytePairCode:
        """The tokens and merges of `byte_vocabulary`."""
        return BytePairCode.load(self._tokenizer_file("byte_bpe_50k.json"))

    @property
    def word_vocabulary(self) -> Vocabulary:
        """BPE vocabulary over lowercased words; id 1 is the end-of-document token."""
        return self._vocabulary("word_bpe_49k.json", end_id=1)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def _vocabulary(self, filename: str, end_id: int) -> Vocabulary:
        return Vocabulary.load(self.spark, self._tokenizer_file(filename), end_id)

    def _tokenizer_file(self, filename: str) -> Path:
        tokenizer_dir = self.tokenizers or os.environ.get("TOKENIZER_DIR")
        if not tokenizer_dir:
            raise ValueError(
                "name the folder of the tokenizer files, or set TOKENIZER_DIR"
            )
        return Path(tokenizer_dir) / filename
