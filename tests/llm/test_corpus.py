"""Tests that document keys are unique and that ``stored`` cleans up shuffle files and restores session settings."""

import time
from pathlib import Path

from ledgerspark.llm.corpus import document_key, stored
from tests.support import rows


def test_documents_with_null_ids_get_unique_keys(spark):
    null_id_documents = spark.range(300_000).selectExpr(
        "bigint(NULL) doc_id", "concat('text number ', id, ' of many') text"
    )
    assert null_id_documents.select(document_key()).distinct().count() == 300_000


def test_stored_removes_shuffle_files_and_restores_session_settings(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            file
            for folder in disk_manager.localDirsString()
            for file in Path(folder).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    settings = spark.conf.getAll
    result = stored(spark.range(100).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        list_shuffle_files() <= files_before
        and spark.conf.getAll == settings
        and rows(result) == rows(spark.range(100))
    )
