"""Named vector tables: Parquet rows with a fixed-width ``vector`` column."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowloom.functions.vectors import rejection_reason
from rowloom.operators.merging import MergeRule
from rowloom.sources.versioned import Catalog, VersionedTable

log = logging.getLogger(__name__)


class VectorTable:
    """A table that validates the schema and quarantines invalid vectors on every write.

    Records may include a ``reason`` column, such as the error from a failed request, which is
    preserved in quarantine.
    """

    def __init__(self, table: VersionedTable, width: int):
        self.table = table
        self.width = width

    def read(self) -> DataFrame:
        return self.table.read()

    def rejected(self) -> DataFrame:
        """Return the quarantined records, each with its ``reason``."""
        return self.table.rejected()

    def report_rejected(self) -> int:
        """Log and return the number of quarantined records."""
        n_rejected = (
            self.rejected().count() if self.table.version().rejected_paths else 0
        )
        level = logging.WARNING if n_rejected else logging.INFO
        log.log(
            level, "The quarantine of %s holds %d records", self.table.path, n_rejected
        )
        return n_rejected

    def require_width(self, width: int | None) -> None:
        if width != self.width:
            raise ValueError(
                f"{self.table.path} holds vectors of width {self.width}, not {width}"
            )

    def replace(self, records: DataFrame) -> None:
        """Overwrite the table's rows, schema and quarantine."""
        self.table.overwrite(records, self._rejection(records), width=self.width)

    def append(self, records: DataFrame) -> None:
        """Append records without rewriting or deleting existing rows."""
        self.table.append(records, self._rejection(records), width=self.width)

    def merge(self, records: DataFrame, rule: MergeRule) -> None:
        """Merge as in ``VersionedTable.merge``. Rejected records never replace existing rows."""
        self.table.merge(records, rule, self._rejection(records), width=self.width)

    def _rejection(self, records: DataFrame) -> Column:
        if dict(records.dtypes).get("vector") not in ("array<float>", "array<double>"):
            raise ValueError(
                f"Records need a 'vector' of floats or doubles: {records.dtypes}"
            )
        vector_error = rejection_reason(F.col("vector"), self.width)
        return (
            F.coalesce("reason", vector_error)
            if "reason" in records.columns
            else vector_error
        )


class VectorStore(Catalog):
    """A catalog of vector tables under one root directory."""

    def create(self, name: str, records: DataFrame, width: int) -> VectorTable:
        """Create or replace a table. Pass ``records.limit(0)`` to create only the schema."""
        table = VectorTable(self.table(name), width)
        table.replace(records)
        return table

    def open(self, name: str) -> VectorTable:
        """Open an existing table using its stored vector width."""
        table = self.existing(name)
        return VectorTable(table, table.properties["width"])

    def open_or_begin(self, name: str, width: int) -> VectorTable:
        """Open a table and validate its width. A missing table is created on the first write."""
        table = self.table(name)
        vector_table = VectorTable(table, table.properties.get("width", width))
        vector_table.require_width(width)
        return vector_table
