"""Write a validated feed, split into accepted and quarantined rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.storage.stored_table import StoredTable

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def write_validated_rows(validated_df: DataFrame, location: str) -> StoredTable:
    """Write rows with a null `reason` to the `accepted` partition and the rest to `quarantine`.

    Both are written in one scan and published as one version, so they always reconcile with the same input.
    """
    table = StoredTable(validated_df.sparkSession, location)
    table.replace(
        validated_df,
        part=F.when(F.col("reason").isNull(), ACCEPTED).otherwise(QUARANTINE),
    )
    return table
