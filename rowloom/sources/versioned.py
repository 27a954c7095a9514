"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a dataset it is reading, and an interrupted overwrite loses the old data.
Each write therefore goes to a new folder, then commits a small JSON manifest listing the folders
in the new version. An interrupted job commits nothing. Concurrent writers are not supported.

Merges write only a delta. Readers resolve the affected keys (merge-on-read) until ``compact``
merges the deltas into the base data.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowloom.operators.joins import select_join_keys
from rowloom.operators.merging import MergeRule
from rowloom.sources.files import OwnedFolder, SharedPath
from rowloom.sources.scratch import materialize, scratch_scope
from rowloom.sources.tables import empty_frame

_VERSION_FILE = re.compile(r"\d{12}\.json")
_TABLE_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

SMALL_FOLDER_BYTES = 128 << 20
# Delta-to-base size ratio at which compaction rewrites the base data. This limits write
# amplification: a row is rewritten only a few times, however many merges follow.
COMPACTION_RATIO = 0.25
# A merge triggers compaction when the number of deltas exceeds this limit.
MAX_DELTAS = 64


@dataclass(frozen=True)
class Version:
    """Manifest of a table snapshot. An empty schema means the table is new or dropped."""

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    paths: list[str] = field(default_factory=list)
    rejected_paths: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)
    delta_paths: list[str] = field(default_factory=list)
    merge_rule: dict[str, Any] = field(default_factory=dict)

    def folders(self) -> set[str]:
        attachments = self.properties.get("attachments", {}).values()
        all_paths = *self.paths, *self.delta_paths, *self.rejected_paths, *attachments
        return {path.partition("/")[0] for path in all_paths}


def _add_reason_field(schema: dict[str, Any]) -> dict[str, Any]:
    return StructType.fromJson(schema).add("reason", "string").jsonValue()


class VersionedTable:
    """A versioned Parquet table stored at ``path``.

    Write methods evaluate their input once. Rows for which ``reject`` returns a non-null reason are
    quarantined; the input may include a ``reason`` column for that expression to use. Extra keyword
    arguments are stored as properties of the new version. If ``counted`` is set, each version also
    records its row count in the ``count`` property.
    """

    def __init__(self, spark: SparkSession, path: str, *, counted: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self._counted = counted
        self._latest = Version()
        self._written: list[OwnedFolder] = []

    def version(self) -> Version:
        """Return the latest version. Once one is cached, only newer versions are looked up."""
        number = self._latest.number
        if not number:
            names = SharedPath(self.spark, f"{self.path}/_versions").children()
            number = max(
                (int(name[:12]) for name in names if _VERSION_FILE.match(name)),
                default=0,
            )
        while self._version_file(number + 1).exists():
            number += 1
        self._latest = self._load(number)
        return self._latest

    def exists(self) -> bool:
        return bool(self.version().schema)

    @property
    def properties(self) -> dict[str, Any]:
        return self.version().properties

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._current(self._existing())

    def received(self) -> DataFrame:
        """Read the base and delta rows without merging them, including superseded rows."""
        version = self._existing()
        return self._scan(version.paths + version.delta_paths, version.schema)

    def rejected(self) -> DataFrame:
        """Read the rows quarantined since the last overwrite, each with its ``reason``."""
        version = self._existing()
        return self._scan(version.rejected_paths, _add_reason_field(version.schema))

    def overwrite(
        self, df: DataFrame, reject: Column | None = None, **properties: Any
    ) -> None:
        """Replace the table's data, schema, quarantine and properties."""
        empty_version = Version(
            self.version().number, df.drop("reason").schema.jsonValue()
        )
        self._publish(self._add(empty_version, df, reject), properties)

    def append(
        self, df: DataFrame, reject: Column | None = None, **properties: Any
    ) -> None:
        """Append rows matching the table schema without modifying existing files."""
        self._publish(self._add(self._fitting(df), df, reject), properties)

    def merge(
        self,
        delta: DataFrame,
        rule: MergeRule,
        reject: Column | None = None,
        **properties: Any,
    ) -> None:
        """Upsert ``delta`` without reading or rewriting existing rows.

        All merges into a table must use the same ``rule``.
        """
        staged = self._fitting(delta)
        reason = F.col("reason")
        rule_config = json.loads(json.dumps(asdict(rule)))
        if staged.merge_rule not in ({}, rule_config):
            raise ValueError(
                f"{self.path} is merged by {staged.merge_rule}, not by {rule_config}"
            )
        with scratch_scope(self.spark):
            if reject is not None:
                flagged_df = materialize(delta.withColumn("reason", reject), "delta")
                staged = self._add(
                    staged, flagged_df.filter(reason.isNotNull()), reason
                )
                delta = flagged_df.filter(reason.isNull()).drop("reason")
            new_path = self.attach(rule.resolve(delta), "rows")
        path_updates = (
            {"delta_paths": [*staged.delta_paths, new_path]}
            if staged.paths
            else {"paths": [new_path]}
        )
        self._publish(
            replace(staged, merge_rule=rule_config, **path_updates), properties
        )
        if len(staged.delta_paths) >= MAX_DELTAS:
            self.compact()

    def set_properties(self, **properties: Any) -> None:
        self._publish(self._existing(), properties)

    def compact(self) -> None:
        """Merge deltas into the base data if they are large enough, and compact small folders."""
        base = staged = self._existing()
        if base.delta_paths and self._size(
            base.delta_paths
        ) >= COMPACTION_RATIO * self._size(base.paths):
            staged = replace(
                base, paths=[self.attach(self._current(base), "rows")], delta_paths=[]
            )
        staged = replace(
            staged,
            paths=self._put_together(staged.paths, staged.schema),
            delta_paths=self._put_together(staged.delta_paths, staged.schema),
            rejected_paths=self._put_together(
                staged.rejected_paths, _add_reason_field(staged.schema)
            ),
        )
        if staged != base:
            self._publish(staged, {})

    def attach(self, df: DataFrame, label: str) -> str:
        """Write an auxiliary table and return its folder name for the ``attachments`` property."""
        folder = self._new_folder(label)
        df.write.mode("append").parquet(folder.path)
        return folder.name

    def drop(self) -> list[str]:
        """Drop the table, delete data this instance wrote, and return folders from other runs."""
        self._publish(Version(self._existing().number), {})
        self.vacuum()
        return self.unused_folders()

    def unused_folders(self) -> list[str]:
        """List folders the current version does not reference, for a retention job to expire."""
        referenced = self.version().folders()
        folder_names = SharedPath(self.spark, f"{self.path}/data").children()
        return [self.locate(name) for name in folder_names if name not in referenced]

    def vacuum(self, keep_versions: int = 1) -> None:
        """Delete folders written by this instance that no retained version references.

        Reads of older snapshots that depend on those folders will fail.
        """
        latest = self.version().number
        if latest <= keep_versions:
            return
        retained_versions = range(latest - keep_versions + 1, latest + 1)
        referenced = {
            name
            for number in retained_versions
            for name in self._load(number).folders()
        }
        for folder in [
            folder for folder in self._written if folder.name not in referenced
        ]:
            folder.remove()
            self._written.remove(folder)

    def locate(self, name: str) -> str:
        """Return the full path of a manifest entry or attachment."""
        return f"{self.path}/data/{name}"

    def _existing(self) -> Version:
        version = self.version()
        if not version.schema:
            raise LookupError(f"No table is stored at {self.path}")
        return version

    def _fitting(self, df: DataFrame) -> Version:
        """Validate the input schema and return the current version.

        A new table takes its schema from ``df``.
        """
        version, df = self.version(), df.drop("reason")
        if not version.schema:
            return replace(version, schema=df.schema.jsonValue())
        fields = StructType.fromJson(version.schema).fields
        expected = {column.name: column.dataType.simpleString() for column in fields}
        if dict(df.dtypes) != expected:
            raise ValueError(
                f"{self.path} has the columns {expected}, not {dict(df.dtypes)}"
            )
        return version

    def _scan(self, paths: Sequence[str], schema: dict[str, Any]) -> DataFrame:
        spark_schema = StructType.fromJson(schema)
        if not paths:
            return empty_frame(self.spark, spark_schema)
        return self.spark.read.schema(spark_schema).parquet(*map(self.locate, paths))

    def _current(self, version: Version) -> DataFrame:
        """Read a snapshot, applying the merge rule only to keys present in its deltas."""
        base_df = self._scan(version.paths, version.schema)
        if not version.delta_paths:
            return base_df
        rule = MergeRule(**version.merge_rule)
        delta_df = self._scan(version.delta_paths, version.schema)
        changed_keys = select_join_keys(delta_df, rule.keys)
        merged_df = rule.resolve(
            delta_df.unionByName(base_df.join(changed_keys, rule.keys, "left_semi"))
        )
        return merged_df.unionByName(base_df.join(changed_keys, rule.keys, "left_anti"))

    def _size(self, paths: Sequence[str]) -> int:
        return sum(SharedPath(self.spark, self.locate(path)).size() for path in paths)

    def _put_together(self, paths: list[str], schema: dict[str, Any]) -> list[str]:
        small_paths = [
            path for path in paths if self._size([path]) < SMALL_FOLDER_BYTES
        ]
        if len(small_paths) < 2:
            return paths
        compacted_path = self.attach(
            self._scan(small_paths, schema).hint("rebalance"), "rows"
        )
        return [*(path for path in paths if path not in small_paths), compacted_path]

    def _new_folder(self, label: str) -> OwnedFolder:
        folder = OwnedFolder(self.spark, f"{self.path}/data", label)
        self._written.append(folder)
        return folder

    def _add(
        self, staged: Version, df: DataFrame, reject: Column | None = None
    ) -> Version:
        """Write ``df`` to a new folder and return an uncommitted version that references it."""
        if reject is None:
            return replace(staged, paths=[*staged.paths, self.attach(df, "rows")])
        folder = self._new_folder("rows")
        flagged_df = df.withColumn("reason", reject).withColumn(
            "accepted", F.isnull("reason")
        )
        flagged_df.write.mode("append").partitionBy("accepted").parquet(folder.path)
        partition_paths = {
            name: [f"{folder.name}/{name}"] for name in folder.children()
        }
        return replace(
            staged,
            paths=staged.paths + partition_paths.get("accepted=true", []),
            rejected_paths=staged.rejected_paths
            + partition_paths.get("accepted=false", []),
        )

    def _publish(self, staged: Version, properties: dict[str, Any]) -> None:
        properties = staged.properties | properties
        if self._counted and staged.schema:
            properties["count"] = self._current(staged).count()
        version = replace(staged, number=staged.number + 1, properties=properties)
        self._version_file(version.number).publish_text(json.dumps(asdict(version)))

    def _load(self, number: int) -> Version:
        if number == self._latest.number:
            return self._latest
        return Version(**json.loads(self._version_file(number).read_text()))

    def _version_file(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_versions/{number:012d}.json")


class Catalog:
    """A catalog of named tables under a root folder."""

    def __init__(self, spark: SparkSession, root: str, *, counted: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self._counted = counted
        self._handles: dict[str, VersionedTable] = {}

    def table(self, name: str) -> VersionedTable:
        """Return a handle to the named table, whether or not it exists yet."""
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(
                f"A name consists of letters, digits, '_', '.' and '-', not {name!r}"
            )
        handle = VersionedTable(
            self.spark, f"{self.root}/{name}", counted=self._counted
        )
        return self._handles.setdefault(name, handle)

    def existing(self, name: str) -> VersionedTable:
        """Return the named table, or raise ``LookupError`` if it does not exist."""
        table = self.table(name)
        if not table.exists():
            raise LookupError(f"{self.root} holds {self.names()}, not {name!r}")
        return table

    def names(self) -> list[str]:
        folders = filter(
            _TABLE_NAME.fullmatch, SharedPath(self.spark, self.root).children()
        )
        return [name for name in folders if self.table(name).exists()]

    def drop(self, name: str) -> list[str]:
        """See ``VersionedTable.drop``."""
        return self.existing(name).drop()
