"""The merchant dimension."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import cleaned
from ledgerspark.functions.times import timestamp_ntz_lit
from ledgerspark.operators.upsert import upsert
from ledgerspark.sources.roster import get_first_row_per_key, is_live, login


def sync_dimension(
    dimension: DataFrame, roster: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert the first roster row for each store into the dimension and return the result.

    Inactive stores are deleted. Stores missing from the roster are not updated.
    """
    stores = get_first_row_per_key(roster, "store_id", cleaned("store_id")).withColumns(
        {
            "platform": F.col("app_label"),
            "username": login(),
            "is_active": is_live(),
            "updated_at": timestamp_ntz_lit(run_time),
        }
    )
    return upsert(dimension, stores.select(*dimension.columns), ["store_id"]).filter(
        "is_active IS NOT FALSE"
    )
