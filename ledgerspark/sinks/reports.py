"""Write-once reports, stored as folders of Parquet, CSV or JSON files.

An existing report is never overwritten. The new one gets the next available suffix: ``-02``, ``-03`` and so on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.times import format_range_folder
from ledgerspark.operators.columns import quoted
from ledgerspark.periods import Period
from ledgerspark.storage import DraftFolder, Location, read_parquet

MASTER = "0Master"

# A master filtered to a subset of outlets must not be mistaken for the full one.
FILTERED_MASTER_NAME = "CUSTOM_Master"

# By default, Spark trims values and escapes quotes with a backslash, which spreadsheets can't parse.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def next_available_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return ``folder/name``, adding the first unused numeric suffix if that path already exists."""
    existing_names = set(Location(spark, folder).names())
    candidate, copy_number = name, 1
    while candidate in existing_names:
        copy_number += 1
        candidate = f"{name}-{copy_number:02d}"
    return f"{folder}/{candidate}"


def write_report(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a Parquet report and read it back, so that downstream steps don't recompute it."""
    spark = frame.sparkSession
    path = next_available_path(spark, folder, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def write_masters(
    frame: DataFrame,
    folder: str,
    order_by: Sequence[str],
    name: str = MASTER,
    period: Period | None = None,
) -> DataFrame:
    """Write one master per date range to ``folder/<start>_to_<end>/<name>`` and read them all back.

    All ranges are written in one pass, sorted by ``order_by`` within each file. A master is published only when
    complete. If ``period`` is given, all rows go to a single master in that period's folder.
    """
    spark = frame.sparkSession
    paths = []
    with DraftFolder(spark, folder) as staging_dir:
        with_range = frame.withColumn(
            "_range", F.lit(period.folder) if period else format_range_folder()
        )
        with_range.sortWithinPartitions("_range", *order_by).write.partitionBy(
            "_range"
        ).parquet(staging_dir.path)
        for entry in staging_dir.names():
            if entry.startswith("_range="):
                paths.append(
                    next_available_path(
                        spark, f"{folder}/{entry.removeprefix('_range=')}", name
                    )
                )
                (staging_dir / entry).move_to(Location(spark, paths[-1]))
    return read_parquet(spark, frame.schema, paths)


def write_keyed_report(
    frame: DataFrame, folder: str, name: str, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Write a report hash-bucketed by ``key`` for single-key lookups, and read it back.

    Partitioning by key would create millions of small files. Instead, keys are hashed into one folder per shuffle
    partition, and each file is sorted so that readers can skip other keys using Parquet statistics.
    Rebalancing lets several tasks write the bucket of a skewed key.
    """
    spark = frame.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{next_available_path(spark, folder, name)}/buckets-{num_buckets}"
    bucketed = frame.hint("rebalance", key).withColumn(
        "_bucket", _hash_bucket(F.col(key), num_buckets)
    )
    bucketed.sortWithinPartitions("_bucket", key, *order_by).write.partitionBy(
        "_bucket"
    ).parquet(path)
    return spark.read.schema(bucketed.schema).parquet(path).drop("_bucket")


def read_keyed_report(
    spark: SparkSession, path: str, key: str, value: str
) -> DataFrame:
    """Read the rows where ``key`` equals ``value`` from a report written by :func:`write_keyed_report`."""
    [buckets_dir] = Location(spark, path).names()
    bucket = _hash_bucket(F.lit(value), int(buckets_dir.removeprefix("buckets-")))
    report = spark.read.parquet(f"{path}/{buckets_dir}")
    return report.filter((F.col("_bucket") == bucket) & (F.col(key) == value)).drop(
        "_bucket"
    )


def write_csv(frame: DataFrame, folder: str, name: str) -> str:
    """Write CSV files with a header, casting every column to string."""
    path = next_available_path(frame.sparkSession, folder, name)
    frame.selectExpr(
        *(f"string({quoted(column)})" for column in frame.columns)
    ).write.csv(path, **_CSV_OPTIONS)
    return path


def write_json_objects(
    frame: DataFrame, folder: str, name: str, compression: str | None = None
) -> str:
    """Write one JSON object per line, including null fields. Null strings become empty strings."""
    path = next_available_path(frame.sparkSession, folder, name)
    fill_null_strings(frame).write.json(
        path, compression=compression, ignoreNullFields=False
    )
    return path


def write_json_arrays(frame: DataFrame, folder: str, name: str) -> str:
    """Write one JSON array per line, in column order. Null strings become empty strings."""
    path = next_available_path(frame.sparkSession, folder, name)
    values = F.array(
        *(F.col(quoted(column)).cast("variant") for column in frame.columns)
    )
    fill_null_strings(frame).select(F.to_json(values)).write.text(path)
    return path


def fill_null_strings(frame: DataFrame) -> DataFrame:
    """Replace null strings with empty strings, as a shared sheet displays them. Other types are unchanged."""

    def build_fill_expr(name: str, dtype: str) -> str:
        return (
            f"coalesce({quoted(name)}, '') AS {quoted(name)}"
            if dtype == "string"
            else quoted(name)
        )

    return frame.selectExpr(
        *(build_fill_expr(name, dtype) for name, dtype in frame.dtypes)
    )


def _hash_bucket(key: Column, num_buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(num_buckets))
