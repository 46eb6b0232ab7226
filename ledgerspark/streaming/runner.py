"""Run streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerspark.sinks.tables import StoredTable
from ledgerspark.workspace import own_scratch


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all new input since the last checkpoint, then stop. Query failures propagate to the caller."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
    table: StoredTable,
    mode: str = "append",
) -> None:
    """Pass each available micro-batch to ``write_batch``, which must be idempotent as restarts can replay a batch.

    If no input has ever arrived, ``write_batch`` is called with an empty batch to create the target ``table``.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        with own_scratch(stream.sparkSession):
            write_batch(batch)

    run_available_now(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch), checkpoint_dir
    )
    if not table.version():
        write_batch(stream.sparkSession.createDataFrame([], stream.schema))
