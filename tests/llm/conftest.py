import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tillscope.llm.queries import read_documents


def _write(spark, output_dir, rows) -> str:
    make_documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Edge-case corpus with nulls in every column, duplicate rows and ids, and empty, unusual and very long texts."""
    return _write(spark, tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write(spark, tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Directory with a ``documents`` table, parametrized over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(spark, corpus) -> list:
    return read_documents(spark, corpus).collect()
