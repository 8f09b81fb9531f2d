"""Track each active file's rows, so output can be recomputed as files are added or retracted."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tabulary.operators.joins import join_null_safe
from tabulary.operators.reshape import union_by_name
from tabulary.operators.revisions import keep_latest_release
from tabulary.runtime import materialize, materialize_observed
from tabulary.sinks import Warehouse

FILE_KEY = ["office_id", "file_id"]


class CandidateTable:
    """Candidate rows from all active files. For each key, the highest ``precedence`` wins.

    Superseded rows are retained, because they become current again if a higher-precedence file is
    retracted. ``unit`` is the subset of ``keys`` that identifies a group of rows published
    together, such as one month for one office.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str],
        unit: Sequence[str],
    ):
        self._table = warehouse.keyed_table(name, schema, parted_by=["office_id"])
        self._keys = keys
        self._release = precedence
        self._unit = list(unit)

    def winners(self) -> DataFrame:
        """Return the highest-precedence rows for each key."""
        return keep_latest_release(self._table.rows(), self._keys, self._release)

    def files_gone(
        self, offices: DataFrame, listed_files: DataFrame
    ) -> DataFrame | None:
        """Return the tracked files of ``offices`` that are missing from ``listed_files``."""
        if not self._table.count():
            return None
        files = (
            self._table.matching(offices.select("office_id"))
            .select(FILE_KEY)
            .distinct()
        )
        return files.join(listed_files, FILE_KEY, "left_anti")

    def revise(
        self,
        new_rows: DataFrame,
        retracted_files: DataFrame | None,
        publish: Callable[[DataFrame], None],
        filter_open: Callable[[DataFrame], DataFrame] = lambda units: units,
    ) -> None:
        """Add ``new_rows``, which should be materialized, and remove ``retracted_files``.

        ``publish`` receives the highest-precedence rows of every changed unit. A unit that lost a
        file and passes ``filter_open`` also gets a tombstone: a row with a null ``file_id``.
        Candidates are written last, so a batch replayed after a failure produces the same changes.
        """
        new_rows = new_rows.select(self._table.rows().columns)
        delete_keys = new_rows.select(FILE_KEY).distinct()
        candidates = new_rows.withColumn("is_news", lit(True))
        if self._table.count():
            retracted_files = (
                delete_keys.limit(0)
                if retracted_files is None
                else materialize(retracted_files.select(FILE_KEY))
            )
            delete_keys = delete_keys.union(retracted_files)
            existing = self._table.matching(delete_keys.select("office_id"))
            retracted_units = (
                existing.join(retracted_files, FILE_KEY, "left_semi")
                .select(self._unit)
                .distinct()
            )
            updates = union_by_name(
                candidates,
                filter_open(retracted_units).withColumn("is_news", lit(True)),
            )
            candidates = materialize(
                union_by_name(
                    updates,
                    self._in_units(
                        existing.join(delete_keys, FILE_KEY, "anti"), updates
                    ),
                )
            )
            latest = keep_latest_release(
                candidates.filter("file_id IS NOT NULL"), self._keys, self._release
            )
            with_tombstones = latest.union(candidates.filter("file_id IS NULL"))
            changes = self._in_units(with_tombstones, with_tombstones.filter("is_news"))
        else:
            changes = keep_latest_release(candidates, self._keys, self._release)
        changes, (change_count,) = materialize_observed(
            changes.drop("is_news"), "count(*)"
        )
        if change_count:
            publish(changes)
        self._table.change(new_rows, delete_keys)

    def _in_units(self, df: DataFrame, units: DataFrame) -> DataFrame:
        return join_null_safe(
            df, units.select(self._unit).distinct(), self._unit, "left_semi"
        )
