"""Row counts for append-only streaming sinks, avoiding a full scan after every load."""

from cupel.sources.readers import ParquetSource
from cupel.sources.storage import Storage


class SinkRowCounter:
    """Caches the row count alongside the table, keyed by its latest committed micro-batch id.

    Falls back to counting the table if rows were appended without saving a count, either by a
    failed load or by a long-running stream.
    """

    def __init__(self, table: ParquetSource):
        self._table = table
        self._storage = Storage(table.spark, table.path)

    def rows(self) -> int:
        if (count_path := self._note_path()) is None:
            return 0
        if self._storage.exists(count_path):
            return int(self._storage.read_text(count_path))
        return self._table.read().count()

    def note(self, row_count: int) -> int:
        """Save the current row count and return it."""
        if (count_path := self._note_path()) and not self._storage.exists(count_path):
            self._storage.create_text(count_path, str(row_count))
        return row_count

    def _note_path(self) -> str | None:
        file_names = self._storage.names(f"{self._table.path}/_spark_metadata/[0-9]*")
        batch_ids = [int(name.partition(".")[0]) for name in file_names]
        return f"{self._table.path}/_row_counts/{max(batch_ids)}" if batch_ids else None
