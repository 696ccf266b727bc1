"""Lookup tables that are broadcast when small, so results can be joined back to documents without shuffling text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from tallybook.workspace import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 << 20
_ESTIMATED_ROW_BYTES = 96


def materialize_lookup(df: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Materialize a narrow DataFrame for a join. It is broadcast if its measured size allows, and shuffled otherwise.

    ``extra_bytes`` is the per-row size of any payload beyond a few keys and numeric columns.
    """
    row_bytes = (
        lit(_ESTIMATED_ROW_BYTES)
        if extra_bytes is None
        else extra_bytes + _ESTIMATED_ROW_BYTES
    )
    lookup_df, metrics = materialize_with_metrics(df, size=F.sum(row_bytes))
    return (
        broadcast(lookup_df)
        if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES
        else lookup_df
    )
