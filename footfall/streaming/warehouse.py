"""Streaming ingestion into the warehouse."""

from pyspark.sql import DataFrame

from footfall.jobs.load import write_load
from footfall.sources.store import Change
from footfall.sources.warehouse import Warehouse
from footfall.streaming.base import StreamJob


class WarehouseLoader(StreamJob):
    """Loads each micro-batch of enriched rows with the same logic as the batch job.

    The stored keys are the only state it needs, so duplicates are ignored however late they arrive. As
    long as first occurrences arrive in ``row_ord`` order, the generated ids also match those of a single load.
    """

    source_table = "enriched_rows"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.create())

    def write(self, change: Change, batch_df: DataFrame) -> None:
        write_load(change, batch_df)
