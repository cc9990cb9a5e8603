"""Tests for the command-line interface to the corpus operators."""

from shelfwatch.llm import __main__ as command_line
from shelfwatch.llm.token_files import read_token_files
from tests.compare import assert_rows
from tests.llm.documents import make_corpus


def test_writes_token_files_and_summary(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    make_corpus(spark, ["a b", None]).write.parquet(f"{tmp_path}/documents.parquet")
    command_line.main(
        ["token_files", "--input", str(tmp_path), "--output", f"{tmp_path}/out"]
    )
    summary_df = spark.read.parquet(f"{tmp_path}/out/token_files")
    for output_df in (summary_df, read_token_files(spark, f"{tmp_path}/out/tokens")):
        assert_rows(
            output_df.select("doc_id", "start", "n_tokens"), [(0, 0, 3), (1, 3, 1)]
        )
