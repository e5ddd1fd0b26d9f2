import pyarrow.parquet as pq
import pytest

from tests.llm import made_up_corpus


@pytest.fixture(scope="session")
def given_documents(given_shop):
    return pq.read_table(f"{given_shop}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_docs(spark):
    return made_up_corpus.with_clashing_columns(
        made_up_corpus.documents(spark, made_up_corpus.EDGE_CASE_ROWS, 3)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return made_up_corpus.documents(spark, [])
