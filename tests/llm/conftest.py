import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import DOCUMENT_SCHEMA, generate_text

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "key doc row size shard slot spans kept node root draw count level origin order position words".split()


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge-case rows: nulls in every column, empty and very long texts, duplicate rows and IDs, and a tie."""
    return [
        (1, generate_text(1, 60), "en", "web"),
        (1, generate_text(1, 60), "en", "web"),
        (1, generate_text(2, 60), "en", "web"),
        (2, generate_text(1, 60), None, None),
        (3, None, "en", "web"),
        (4, "", "en", "books"),
        (5, " \t\r\n", "", ""),
        (6, generate_text(3, 60_000), "en", "books"),
        (7, "x" * 100_000, "en", "books"),
        (None, generate_text(4, 60), "en", "web"),
        (None, generate_text(2, 60), "en", "web"),
        (None, None, None, None),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows, tmp_path_factory):
    """Return ``odd_rows`` as a Parquet table, with extra columns that collide with the operators' internal names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    documents = spark.createDataFrame(odd_rows, DOCUMENT_SCHEMA)
    documents.withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMN_NAMES}
    ).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.filter("doc_id < 0")


@pytest.fixture(scope="session")
def corpus(sample_data) -> str:
    return str(sample_data / "sf0.01")
