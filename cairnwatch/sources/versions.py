"""Versioned outputs with atomic overwrites on both file systems and object stores.

A writer writes data to new folders, then commits a small numbered manifest in ``_versions`` that
references them. Readers use the highest version, so they always see a consistent snapshot. A
writer that fails before committing has no visible effect. Each output supports a single writer
at a time.
"""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnwatch.sources.storage import Storage, generate_unique_name

MAIN_PART = "rows"

_COMMIT_LOG_FOLDER = "_versions"
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"encoding": "UTF-8", "ignoreNullFields": "false"},
}


@dataclass(frozen=True)
class Version:
    """A single commit. Version 0 represents an output with no commits yet."""

    number: int
    content: dict[str, Any]

    def folders(self) -> list[str]:
        """List the referenced data folders: a merge table's partitions, or one folder per part."""
        if "partitions" in self.content:
            return [
                name for names in self.content["partitions"].values() for name in names
            ]
        return [part["folder"] for part in self.content.values()]


class VersionedFolder:
    """The commit log of a versioned output."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._storage = Storage(spark, root)

    def path(self, name: str) -> str:
        """Return the full path of a data folder."""
        return self._storage.path(name)

    def subfolders(self, name: str) -> list[str]:
        """List the names of a data folder's subfolders."""
        return self._storage.subfolders(name)

    def current(self) -> Version:
        """Return the latest commit."""
        # Versions are contiguous, so exponential search finds the latest without listing the log.
        number, step = 0, 1
        while step:
            if self._storage.exists(self._file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return self.version(number)

    def version(self, number: int) -> Version:
        """Return the commit with the given version number."""
        manifest = (
            json.loads(self._storage.read_text(self._file(number))) if number else {}
        )
        return Version(number, manifest)

    def commit(self, base_version: Version, manifest: dict[str, Any]) -> Version:
        """Commit the next version; raise ``FileExistsError`` if ``base_version`` is stale."""
        version = Version(base_version.number + 1, manifest)
        self._storage.create_text(
            self._file(version.number), json.dumps(manifest, indent=1)
        )
        return version

    def commits(self) -> DataFrame:
        """Return a streaming DataFrame with the version ``number`` of each commit."""
        self._storage.create_folder(_COMMIT_LOG_FOLDER)
        reader = self._spark.readStream.option("pathGlobFilter", "*.json")
        number = F.substring_index("_metadata.file_name", ".", 1).cast("long")
        return reader.text(self.path(_COMMIT_LOG_FOLDER), wholetext=True).select(
            number.alias("number")
        )

    def superseded(self, versions_to_retain: int) -> list[str]:
        """List data folders referenced only by commits before the last ``versions_to_retain``.

        They are safe to delete once no job is reading them. In-progress writes are never listed.
        """
        if versions_to_retain < 1:
            raise ValueError("The newest version must be kept.")
        latest = self.current().number
        expired = set()
        retained = set()
        for number in range(1, latest + 1):
            folders = retained if number > latest - versions_to_retain else expired
            folders.update(self.version(number).folders())
        return [
            self.path(name)
            for name in sorted(expired - retained)
            if self._storage.exists(name)
        ]

    @staticmethod
    def _file(number: int) -> str:
        return f"{_COMMIT_LOG_FOLDER}/{number:010d}.json"


@dataclass(frozen=True)
class Snapshot:
    """A published version of a table and its accompanying reports."""

    spark: SparkSession
    root: str
    version: Version

    def read(self, part: str = MAIN_PART) -> DataFrame:
        """Read the table, or the named report, using the schema it was written with."""
        if part not in self.version.content:
            raise FileNotFoundError(
                f"{self.root} holds no published table called {part!r}."
            )
        metadata = self.version.content[part]
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.load(
            f"{self.root}/{metadata['folder']}", format=metadata["format"]
        )


def publish(
    df: DataFrame, root: str, file_format: str = "parquet", **reports: DataFrame
) -> Snapshot:
    """Atomically replace the table at ``root`` and any accompanying reports.

    ``file_format`` is ``parquet``, or ``json`` for UTF-8 JSON Lines with explicit nulls.
    """
    output = VersionedFolder(df.sparkSession, root)
    base_version = output.current()
    manifest = {}
    for part, part_df in {MAIN_PART: df, **reports}.items():
        folder = generate_unique_name(part)
        part_df.write.save(
            output.path(folder), file_format, **_WRITE_OPTIONS[file_format]
        )
        manifest[part] = {
            "folder": folder,
            "format": file_format,
            "schema": part_df.schema.jsonValue(),
        }
    return Snapshot(df.sparkSession, root, output.commit(base_version, manifest))


def get_current_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """Return the latest committed snapshot of the table at ``root``."""
    version = VersionedFolder(spark, root).current()
    if not version.number:
        raise FileNotFoundError(f"Nothing has been published at {root}.")
    return Snapshot(spark, root, version)
