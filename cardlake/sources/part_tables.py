"""Stored tables of which a merge rewrites only the parts that it changes."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


class Manifest(NamedTuple):
    """``parts`` maps each part's name to its folder; ``info`` holds what a job needs to go on from there."""

    version: int
    parts: dict[str, str]
    info: dict[str, Any]


class PartTable:
    """A table under ``root`` whose rows lie in named parts, each a folder of Parquet files.

    A commit first writes the new parts to a fresh folder, then a small JSON
    manifest that names the current folder of every part.  Readers follow the
    newest manifest.  Until it is in place, and also if the job is killed before,
    the old parts stay in charge.  Earlier manifests keep earlier versions readable.

    The table is for one writer at a time; a second one that commits the same
    version fails.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._written: set[str] = set()
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [status.getPath().getName() for status in self._files.listStatus(path)] if self._files.exists(path) else []

    def manifest(self) -> Manifest:
        """The newest committed manifest; empty, with version 0, for a new table."""
        versions = [int(name[9:-5]) for name in self._names(self.root) if name.startswith("manifest-") and name.endswith(".json")]
        if not versions:
            return Manifest(0, {}, {})
        text = self.spark.read.option("wholetext", True).text(f"{self.root}/manifest-{max(versions):08d}.json").first()[0]
        return Manifest(max(versions), **json.loads(text))

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """All current rows, or those of some parts."""
        current = self.manifest().parts
        folders = [folder for name, folder in current.items() if parts is None or name in parts]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{folder}" for folder in folders])

    def replace(self, rows: DataFrame, part: Column, parts: Collection[str], info: dict[str, Any] | None = None) -> Manifest:
        """Put ``rows`` in place of the rows of ``parts``; all other parts keep their files.

        ``part`` gives each row's part, which must be one of ``parts``.  ``info``
        updates the manifest's.
        """
        old = self.manifest()
        folder = f"data-{uuid.uuid4().hex}"
        columns = [rows[c].cast(self.schema[c].dataType).alias(c) for c in self.schema.fieldNames()]
        (rows.select(*columns, part.cast("string").alias("_part")).hint("rebalance", "_part")
         .write.partitionBy("_part").parquet(f"{self.root}/{folder}"))
        written = {name[6:]: f"{folder}/{name}" for name in self._names(f"{self.root}/{folder}") if name.startswith("_part=")}
        if not written.keys() <= set(parts):
            raise ValueError(f"rows outside the replaced parts: {sorted(written.keys() - set(parts))[:5]}")
        kept = {name: place for name, place in old.parts.items() if name not in parts}
        new = Manifest(old.version + 1, kept | written, old.info | (info or {}))
        self._commit(new)
        self._written |= {*written.values(), f"manifest-{new.version:08d}.json"}
        return new

    def drop_replaced(self) -> list[str]:
        """Delete the replaced parts that this object has written; the versions that need them can't be read any more.

        Returns the folders of replaced parts that others have written.
        """
        current = self.manifest()
        needed = {*current.parts.values(), f"manifest-{current.version:08d}.json"}
        for name in self._written - needed:
            delete_folder(self.spark, f"{self.root}/{name}")
        self._written &= needed
        parts = [f"{folder}/{part}" for folder in self._names(self.root) if folder.startswith("data-")
                 for part in self._names(f"{self.root}/{folder}") if part.startswith("_part=")]
        return [f"{self.root}/{part}" for part in parts if part not in needed]

    def _commit(self, manifest: Manifest) -> None:
        target = self._path(f"{self.root}/manifest-{manifest.version:08d}.json")
        draft = self._path(f"{self.root}/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(json.dumps({"parts": manifest.parts, "info": manifest.info}).encode())
        stream.close()
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"another writer has committed version {manifest.version} of {self.root}")
