import os
from pathlib import Path

import pytest

from tests.llm.documents import make_corpus, make_edge_case_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_corpus(spark, [])


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])
