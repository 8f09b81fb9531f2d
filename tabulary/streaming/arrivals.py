"""Process a folder's new files in micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabulary.runtime import materialized
from tabulary.sinks import Warehouse
from tabulary.sources import Sources
from tabulary.streaming.claims import CandidateTable


class Inbox(ABC):
    """Keeps a published table in sync with the files in one folder."""

    folder: str
    claims: CandidateTable

    @abstractmethod
    def load(
        self,
        sources: Sources,
        files: DataFrame,
        retracted_files: DataFrame | None,
        batch_id: int,
    ) -> None:
        """Publish the rows from new ``files`` and remove those from ``retracted_files``."""

    def follow(
        self, sources: Sources, warehouse: Warehouse, files_per_batch: int | None
    ) -> None:
        """Load the stored files that earlier runs have not fully processed.

        The stream deduplicates on ``file_id``, so each file is delivered once even if the source
        table is rewritten. When a file arrives for an office, that office's files that are no
        longer stored are retracted, which removes the superseded version.
        """

        def process_batch(files: DataFrame, batch_id: int) -> None:
            retracted_files = self.claims.files_gone(files, sources.files(self.folder))
            self.load(sources, files, retracted_files, batch_id)

        stored_files = sources.stream("stored_files", files_per_batch)
        new_files = stored_files.filter(col("folder") == self.folder).dropDuplicates(
            ["file_id"]
        )
        run_until_caught_up(new_files, process_batch, f"{self.folder}_files", warehouse)


def run_until_caught_up(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    name: str,
    warehouse: Warehouse,
) -> None:
    """Call ``process_batch`` on each available micro-batch, checkpointing under ``name``.

    Each batch is materialized, so it can be read repeatedly without recomputation. An interrupted
    batch is replayed, so ``process_batch`` must be idempotent.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream runs in its own session, which has adaptive query execution disabled.
        with materialized(batch_df, warehouse.spark) as materialized_df:
            process_batch(materialized_df, batch_id)

    writer = stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    )
    writer.foreachBatch(run_batch).trigger(availableNow=True).start().awaitTermination()
