"""Keyed tables: batches kept as they arrive and combined when read.

Each merge writes one new folder named by its batch id and changes nothing that is
already stored, so a run that dies half-way loses no rows, and a merge costs as much as
its batch.  Readers combine the folders with the table's reduction.  After
``COMPACT_AFTER`` merges the combined rows are written as a new base, which replaces the
folders up to its batch id for later readers.

A batch that is delivered again writes another folder under the same id; readers take one
complete folder per id.  A table has one writer at a time.  Folders that a newer base
replaces stay in place, as earlier readers may still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roost.sources.paths import complete_folders

COMPACT_AFTER = 20
BASE, BATCH = "base", "batch"


@dataclass(frozen=True)
class KeyedTable:
    """Rows of ``schema`` under ``path``, reduced by ``combine`` to the current rows of each key.

    ``combine`` keeps the schema, and combining already combined rows with further ones
    gives the same as combining all rows at once.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    combine: Callable[[DataFrame], DataFrame]

    def _folders(self) -> tuple[dict[int, str], dict[int, str]]:
        """The newest base and the later batches, as complete folders by batch id."""
        found: dict[str, dict[int, str]] = {BASE: {}, BATCH: {}}
        for name in complete_folders(self.spark, self.path):
            kind, number, _ = name.split("-")
            found[kind].setdefault(int(number), f"{self.path}/{name}")
        newest = max(found[BASE], default=-1)
        base = {newest: found[BASE][newest]} if found[BASE] else {}
        return base, {number: path for number, path in found[BATCH].items() if number > newest}

    def _write(self, rows: DataFrame, kind: str, number: int) -> DataFrame:
        path = f"{self.path}/{kind}-{number:012d}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def next_batch(self) -> int:
        """An id above all stored ones, for batches that carry none."""
        base, batches = self._folders()
        return max([*base, *batches], default=-1) + 1

    def current(self) -> DataFrame:
        """The current rows; none before the first merge."""
        base, batches = self._folders()
        paths = [*base.values(), *batches.values()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.combine(self.spark.read.schema(self.schema).parquet(*paths))

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Add a batch and return its reduced rows; one merged before under the same id changes nothing."""
        added = self._write(self.combine(batch), BATCH, self.next_batch() if batch_id is None else batch_id)
        _, batches = self._folders()
        if len(batches) >= COMPACT_AFTER:
            self._write(self.current(), BASE, max(batches))
        return added

    def replace(self, rows: DataFrame) -> None:
        """Start over from the given rows."""
        self._write(rows, BASE, self.next_batch())
