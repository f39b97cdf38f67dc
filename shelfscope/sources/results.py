"""Versioned result storage with atomic commits, safe against interrupted or rerun jobs.

A job never overwrites its earlier output. It writes plain Parquet tables into a new numbered
folder and then commits that version by adding a manifest. Readers use the latest folder that has
a manifest, so they see either all of the old tables or all of the new ones::

    results/
        v00000001/  _manifest.json  catalog/  counts/
        v00000002/  catalog/                            uncommitted, never read
        v00000003/  _manifest.json  catalog/  counts/   current

A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfscope.sources.folders import Folder
from shelfscope.workspace import resolve_job_folder

_MANIFEST_FILE = "_manifest.json"
_ORIGIN = "_origin"
_VERSION_NAME_PATTERN = re.compile(r"v([0-9]{8,})")

_log = logging.getLogger(__name__)


@dataclass
class Version:
    """A set of tables committed together, with small JSON metadata in ``notes``."""

    folder: Folder
    notes: dict = field(default_factory=dict)
    tables: dict = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return the path of a table's Parquet folder."""
        return f"{self.folder.path}/{self.tables[table]['folder']}"

    def schema(self, table: str) -> StructType:
        """Return a table's stored schema, which is available even if the table is empty."""
        return StructType.fromJson(self.tables[table]["schema"])

    def read(self, table: str) -> DataFrame:
        """Read a table from this version."""
        schema = self.schema(table)
        return (
            self.folder.spark.read.schema(schema)
            .parquet(self.path(table))
            .select(*schema.names)
        )

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads it back."""
        df.write.partitionBy(*partition_by).parquet(f"{self.folder.path}/{table}")
        self.tables[table] = {"folder": table, "schema": df.schema.jsonValue()}
        return self.read(table)

    def write_routed(
        self,
        df: DataFrame,
        route: Column,
        tables: Mapping[str, Sequence[str]],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write several tables in a single pass over ``df``.

        ``route`` gives each row's target table, and ``tables`` maps table names to their columns.
        """
        writer = df.withColumn("table", route).write.partitionBy("table", *partition_by)
        writer.parquet(f"{self.folder.path}/routed")
        for table, columns in tables.items():
            subfolder = f"routed/table={table}"
            (self.folder / subfolder).create()
            schema = df.select(*columns).schema
            self.tables[table] = {"folder": subfolder, "schema": schema.jsonValue()}


class ResultStore:
    """A versioned store of result tables, with one subfolder per version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._known_numbers: list[int] = []

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> ResultStore:
        """Return the store at ``output_dir``, or a new one in the shared folder."""
        return cls(spark, resolve_job_folder(spark, job_name, output_dir))

    @contextmanager
    def new_version(self, **notes: object) -> Iterator[Version]:
        """Open a new version for writing, and commit it only if the block exits without error."""
        number = max(self._numbers(), default=0) + 1
        version = Version(self._version_folder(number), notes)
        yield version
        manifest = {"notes": version.notes, "tables": version.tables}
        version.folder.write_text(_MANIFEST_FILE, json.dumps(manifest))
        _log.info(
            "saved %s in %s",
            ", ".join(version.tables or version.notes),
            version.folder.path,
        )

    def save_notes(self, **notes: object) -> None:
        """Commit a metadata-only version."""
        with self.new_version(**notes):
            pass

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in reversed(self._numbers()):
            folder = self._version_folder(number)
            if manifest := folder.read_text(_MANIFEST_FILE):
                yield Version(folder, **json.loads(manifest))

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.versions(), None)

    def versions_since(self, table: str) -> list[Version]:
        """Return the versions from the newest back to the last that wrote ``table``, else all."""
        recent_versions = []
        for version in self.versions():
            recent_versions.append(version)
            if table in version.tables:
                break
        return recent_versions

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.read_appended(table, self.versions_since(table))

    def read_appended(
        self, table: str, versions: Sequence[Version] | None = None
    ) -> DataFrame:
        """Read an append-only table as the union of its rows in ``versions`` (default: all)."""
        candidates = self.versions() if versions is None else versions
        table_versions = [version for version in candidates if table in version.tables]
        if not table_versions:
            raise FileNotFoundError(
                f"no table {table!r} has been saved in {self.folder.path}"
            )
        schema = table_versions[0].schema(table)
        paths = [version.path(table) for version in table_versions]
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def publish(self, table: str, target: Folder) -> DataFrame:
        """Move the latest version's table to a fixed path that any Parquet reader can use.

        The previously published table is moved back into its own version, so nothing is deleted.
        Raises ``FileExistsError`` if ``target`` exists but was not published by this store. The
        swap is not atomic: ``target`` is missing between the two moves.
        """
        version = self.latest()
        if target.exists():
            origin = target.read_text(_ORIGIN)
            if origin is None:
                raise FileExistsError(
                    f"{target.path} is in the way and was not published here"
                )
            (self.folder / origin.rpartition("/")[0]).create()
            target.move_to(self.folder / origin)
        source = Folder(self.spark, version.path(table))
        source.write_text(_ORIGIN, source.path.removeprefix(f"{self.folder.path}/"))
        source.move_to(target)
        return self.spark.read.schema(version.schema(table)).parquet(target.path)

    def _numbers(self) -> list[int]:
        """Return version numbers in ascending order, cached as streams call this every batch."""
        numbers = self._known_numbers
        if not numbers or not self._version_folder(numbers[-1]).exists():
            matches = map(_VERSION_NAME_PATTERN.fullmatch, self.folder.names())
            numbers[:] = sorted(int(match[1]) for match in matches if match)
        while numbers and self._version_folder(numbers[-1] + 1).exists():
            numbers.append(numbers[-1] + 1)
        return numbers

    def _version_folder(self, number: int) -> Folder:
        return self.folder / f"v{number:08d}"
