"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from coldlane.llm.vocabulary import tokenizer_file
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)


def _write(spark, folder, rows, labels) -> str:
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    labels = [
        (0, 1, 0),
        (1, 0, 1),
        (6, 1, 1),
        (6, 1, 0),
        (7, None, None),
        (None, 1, 1),
        (8, 1, 0),
    ]
    return _write(
        spark, tmp_path_factory.mktemp("odd-corpus"), edge_case_rows(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture
def planned_as_large(spark):
    """Disable auto-broadcast and partition coalescing to plan small tables like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
