"""Enrich uploaded rows with the time their upload was received."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from filmloom.operators.joins import lookup_join


def with_received_at(df: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Add `received_at` by joining on `upload_no`; null for the initial load or unlogged uploads."""
    lookup_df = upload_log.select("upload_no", "received_at")
    return lookup_join(
        df, lookup_df, ["upload_no"], "left", spread_by=struct(*df.columns)
    )
