"""GoFood analytics responses: daily histograms of one metric for one store and date range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.json_fields import (
    as_number,
    wrap_in_json_array,
    is_null_variant,
    number_field,
)
from ledgerspark.functions.money import zero_if_null
from ledgerspark.functions.text import null_if_empty
from ledgerspark.functions.times import local_day
from ledgerspark.operators.columns import with_columns_no_pushdown
from ledgerspark.operators.ranking import keep_first_per_key
from ledgerspark.operators.series import allocate_evenly_by_day
from ledgerspark.sources.pages import explode_with_position
from ledgerspark.workspace import repartition_small_scan

METRICS = ("gross", "net", "commission", "ads", "orders", "cancelled")
STORE_RANGE_KEY = ["store_id", "range_start", "range_end"]

# These metrics count bookings; the others sum an amount.
_COUNT_METRICS = ("orders", "cancelled")

# Sum values as decimals so that totals are deterministic regardless of task order.
_EXACT_DECIMAL_TYPE = "decimal(38,18)"
# Reports store 64-bit integers, so values of this magnitude would overflow.
_OVERFLOW_THRESHOLD = 2.0**63


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest parsed response per store, metric and date range, even if it failed."""
    request_key = [*STORE_RANGE_KEY, "metric"]
    return parse_responses(
        keep_first_per_key(
            repartition_small_scan(responses, *request_key),
            request_key,
            [F.desc("fetched_at"), F.desc("response_id")],
        )
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``total``, ``buckets`` and ``failure`` (null on success)."""
    # A body holds the results of several queries; the fifth covers cancellations within the date range.
    default_result, cancelled_result = (
        F.get_json_object(wrap_in_json_array("body"), f"$[0].responses[{index}]")
        for index in (0, 4)
    )
    parsed_df = with_columns_no_pushdown(
        responses,
        _answer=F.when(F.col("metric") == "cancelled", cancelled_result).otherwise(
            default_result
        ),
    )
    parsed_df = parsed_df.withColumn(
        "_head", F.from_json("_answer", "status variant, error variant, hits variant")
    )
    failure = (
        F.when(F.isnull("_answer"), "unreadable")
        .when(~is_null_variant("_head.error"), "error")
        .when(~as_number("_head.status", "double").eqNullSafe(200), "status")
    )
    parsed_df = with_columns_no_pushdown(
        parsed_df, failure=failure, total=number_field("_head.hits", "total.value")
    )
    return parsed_df.withColumn("buckets", _extract_buckets("_answer")).drop(
        "body", "_answer", "_head"
    )


def get_failed_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the failed responses with their failure reasons."""
    return parsed_df.filter("failure IS NOT NULL").drop("total", "buckets", "days")


def explode_day_buckets(parsed_df: DataFrame) -> DataFrame:
    """Return one row per bucket with a valid date, adding ``position``, ``key_ms``, ``day`` and ``value``."""
    buckets = explode_with_position(
        parsed_df.filter("failure IS NULL"), "buckets", "position", "bucket"
    )
    typed_df = with_columns_no_pushdown(
        buckets,
        key_ms=as_number("bucket.key"),
        value=_extract_bucket_value(F.col("bucket")),
    )
    daily_df = typed_df.withColumn("day", local_day("key_ms")).filter(
        "key_ms <> 0 AND day IS NOT NULL"
    )
    return daily_df.drop("failure", "total", "buckets", "bucket")


def parse_response_days(responses: DataFrame) -> DataFrame:
    """Return the latest responses with ``failure`` and a ``days`` array (``day``, ``value``) within their date range.

    A cancellation total without buckets is allocated evenly across the range. A value that would overflow a report
    is set to null and flags its response as ``value_out_of_range``; the other days are still included.
    """

    def parse_bucket(bucket: Column) -> Column:
        return F.struct(
            F.nullifzero(as_number(bucket["key"])).alias("key_ms"),
            _extract_bucket_value(bucket).alias("value"),
        )

    def to_daily_value(bucket: Column) -> Column:
        decimal_value = F.when(
            F.abs(bucket["value"]) < _OVERFLOW_THRESHOLD,
            bucket["value"].cast(_EXACT_DECIMAL_TYPE),
        )
        return F.struct(
            local_day(bucket["key_ms"]).alias("day"), decimal_value.alias("value")
        )

    daily_values = F.transform(F.transform("buckets", parse_bucket), to_daily_value)
    values_in_range = F.filter(
        daily_values,
        lambda bucket: bucket["day"].between(F.col("range_start"), F.col("range_end")),
    )
    has_only_total = F.expr("metric = 'cancelled' AND total > 0") & (
        zero_if_null(F.array_size("buckets")) == 0
    )
    days = F.when(
        F.isnull("failure"),
        F.when(has_only_total, allocate_evenly_by_day("total")).otherwise(
            values_in_range
        ),
    )
    parsed_df = with_columns_no_pushdown(
        get_latest_responses(responses), days=days
    ).drop("total", "buckets")
    overflow_failure = F.when(
        F.exists("days", lambda day: day["value"].isNull()), "value_out_of_range"
    )
    return parsed_df.withColumn("failure", F.coalesce("failure", overflow_failure))


def pivot_daily_metrics(
    parsed_df: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Explode the days from :func:`parse_response_days` into rows with one column per metric, ready to be summed."""
    metric_exprs = [
        f"if(metric = '{metric}', value, NULL) AS {metric}" for metric in metrics
    ]
    return parsed_df.select(*STORE_RANGE_KEY, "metric", F.inline("days")).selectExpr(
        *STORE_RANGE_KEY, "day", *metric_exprs
    )


def _extract_bucket_value(bucket: Column) -> Column:
    # Bucket fields that are not objects cast to null and are dropped.
    sub_aggregations = F.array_compact(
        F.map_values(bucket).try_cast("array<struct<value: variant>>")
    )
    value = F.when(
        F.col("metric").isin(*_COUNT_METRICS), bucket["doc_count"]
    ).otherwise(F.get(sub_aggregations, 0)["value"])
    return zero_if_null(
        F.transform(F.array(value), lambda raw_value: as_number(raw_value, "double"))[0]
    )


def _extract_buckets(json_col: str) -> Column:
    """Extract the first ``buckets`` array at any depth as maps, which preserve field order (variants do not)."""
    # In compact JSON this pattern cannot match inside a string value. The parser stops at the end of the array.
    buckets_json = null_if_empty(
        F.regexp_extract(json_col, r'(?s)[{,]"buckets":(\[.*)', 1)
    )
    bucket_schema = "map<string, variant>"
    # A single non-object element fails the whole-array parse, so fall back to parsing each element.
    per_element_fallback = F.transform(
        F.from_json(buckets_json, "array<string>"),
        lambda text: F.from_json(text, bucket_schema),
    )
    return F.coalesce(
        F.from_json(buckets_json, f"array<{bucket_schema}>"), per_element_fallback
    )
