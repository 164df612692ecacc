"""Tables that change as a whole: readers see a write completely or not at all.

Every write puts new files beside the old ones and then adds one small file
that says which folders make up the new version. A stop before that leaves the
earlier version as it was, and there is nothing to repair afterwards: whatever
comes next starts from the version that readers see. Earlier versions stay
readable.

A version can take rows of older folders out of force by their keys, so a merge
writes only what changes. A plain Parquet folder is a table without versions;
the first merge or replacement gives it one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from wayfare.operators.joins import broadcast_if_small, same_values
from wayfare.session import folder_names, path_exists, read_text, write_text
from wayfare.sources.partitions import FLAG, write_folders

#: Keys of replaced rows that are sent to every task; at some 100 bytes each they take 10 MB.
SENT_KEYS = 100_000


class Part(NamedTuple):
    """A folder of rows, and tables of keys whose rows in it no longer count."""

    folder: str
    replaced: list[str]


class Version(NamedTuple):
    number: int
    label: str | None
    parts: list[Part]


class VersionedTable:
    """The table at ``path``; ``by`` names the columns that its folders are partitioned by."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, by: Sequence[str] = ()):
        self.spark, self.path, self.schema, self.by = spark, path.rstrip("/"), schema, list(by)
        self.store = f"{self.path}/_versions"

    # ------------------------------------------------------------ reading

    def numbers(self) -> list[int]:
        """Numbers of all versions, oldest first; none for a plain folder."""
        if not path_exists(self.spark, self.store):
            return []
        return sorted(int(name.removesuffix(".json")) for name in folder_names(self.spark, self.store) if name.endswith(".json"))

    def version(self, number: int | None = None) -> Version | None:
        """A version by its number, the newest by default; None if the table does not exist yet."""
        number = number or max(self.numbers(), default=0)
        if number:
            stored = json.loads(read_text(self.spark, f"{self.store}/{number:010}.json"))
            return Version(number, stored["label"], [Part(f"{self.path}/{p['folder']}".rstrip("/"), p["replaced"]) for p in stored["parts"]])
        return Version(0, None, [Part(self.path, [])]) if path_exists(self.spark, self.path) else None

    def labels(self) -> dict[str, int]:
        """The newest version for each label."""
        found = (self.version(number) for number in self.numbers())
        return {v.label: v.number for v in found if v.label is not None}

    def read(self, number: int | None = None) -> DataFrame:
        """The rows of a version, the newest by default; no rows if the table does not exist yet."""
        version = self.version(number)
        if version is None or not version.parts:
            return self.spark.createDataFrame([], self.schema)
        return reduce(DataFrame.unionByName, map(self._rows, version.parts))

    def _rows(self, part: Part) -> DataFrame:
        if "region" in self.by:  # a folder's name cannot tell an empty region from NULL
            rows = self.spark.read.schema(StructType([*self.schema.fields, StructField(FLAG, BooleanType())])).parquet(part.folder)
            rows = rows.withColumn("region", F.when(F.col(FLAG), "").otherwise(F.col("region"))).select(*self.schema.fieldNames())
        else:
            rows = self.spark.read.schema(self.schema).parquet(part.folder)
        for folder in part.replaced:
            keys = self.spark.read.parquet(f"{self.path}/{folder}")
            rows = rows.join(broadcast_if_small(keys, SENT_KEYS), same_values(rows, keys, keys.columns), "left_anti")
        return rows

    # ------------------------------------------------------------ writing

    def _new_folder(self) -> str:
        return f"_versions/{uuid.uuid4().hex}"

    def _write(self, rows: DataFrame) -> Part:
        folder = f"{self.path}/{self._new_folder()}"
        write_folders(rows.select(*self.schema.fieldNames()), folder, self.by)
        return Part(folder, [])

    def _publish(self, parts: list[Part], label: str | None) -> int:
        number = max(self.numbers(), default=0) + 1
        listed = [{"folder": p.folder.removeprefix(self.path).strip("/"), "replaced": p.replaced} for p in parts]
        write_text(self.spark, f"{self.store}/{number:010}.json", json.dumps({"label": label, "parts": listed}))
        return number

    def overwrite(self, rows: DataFrame, label: str | None = None) -> int:
        """Make ``rows`` the whole table, without listing its files again; returns the version's number."""
        return self._publish([self._write(rows)], label)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Make ``rows`` the whole table and read it back."""
        return self.read(self.overwrite(rows, label))

    def append(self, rows: DataFrame) -> None:
        """Add rows. A table without versions stays a plain folder, which any reader can use."""
        version = self.version()
        if version is None or version.number == 0:
            write_folders(rows.select(*self.schema.fieldNames()), self.path, self.by)
        else:
            self._publish([*version.parts, self._write(rows)], version.label)

    def merge(self, rows: DataFrame, keys: Sequence[str], replaced: DataFrame | None = None, label: str | None = None) -> DataFrame:
        """Replace all rows that have the same ``keys`` as one of ``rows``, or as one of ``replaced`` if given.

        Nothing that stays is written again. NULL keys equal NULL.
        """
        new = self._write(rows)
        return self.read(self._publish([*self._without((self._rows(new) if replaced is None else replaced).select(*keys)), new], label))

    def remove(self, keys: DataFrame, label: str | None = None) -> DataFrame:
        """Take out all rows that equal one of ``keys`` in its columns."""
        return self.read(self._publish(self._without(keys), label))

    def _without(self, keys: DataFrame) -> list[Part]:
        version = self.version()
        if version is None:
            return []
        folder = self._new_folder()
        keys.distinct().write.parquet(f"{self.path}/{folder}")
        return [Part(part.folder, [*part.replaced, folder]) for part in version.parts]
