"""Input tables and a path-based table store.

``read_input`` reads one input table (a parquet file or folder) from a data
folder. ``TableStore`` keeps named output tables side by side under one root
(``bronze``, ``silver``, ``gold_state``, ...).

Every write puts its rows into a new folder. A small commit file then names the
folders of each table, so readers see all rows of a write or none, several tables can
change at once, and a plan may read the very table it replaces. Progress such as the
last load applied is kept in the same commit: a job stopped at any point neither
loses nor repeats a load. Old folders stay until ``drop_replaced`` or the storage's
own retention rule deletes them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.session import checkpoint_dir
from tierline.sources.commits import CommitLog


def input_path(data_dir: str, name: str) -> str:
    """Path of input table ``name`` in ``data_dir`` (``name.parquet`` or ``name``)."""
    base = data_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base and not base.startswith("file:"):
        return candidate
    local = candidate[len("file:"):] if candidate.startswith("file:") else candidate
    return candidate if os.path.exists(local) else f"{base}/{name}"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir``; columns are pruned and
    filters pushed into the parquet scan by Catalyst."""
    return spark.read.parquet(input_path(data_dir, name))


def read_table(spark: SparkSession, name: str, catalog: str | None = None,
               schema: str | None = None) -> DataFrame:
    """Read a catalog table by name, qualifying it when parts are given."""
    parts = [p for p in (catalog, schema) if p] + [name]
    return spark.table(".".join(parts))


class SchemaChangeError(ValueError):
    """Raised when a write would add or retype a column of a kept schema."""


def align_to_schema(df: DataFrame, stored: StructType) -> DataFrame:
    """Check ``df`` against a stored schema that must not change.

    New columns or a column of another type raise ``SchemaChangeError``;
    stored columns missing from ``df`` become nulls; columns take the stored
    order.
    """
    incoming = {f.name: f.dataType for f in df.schema.fields}
    kept = {f.name: f.dataType for f in stored.fields}
    added = [c for c in incoming if c not in kept]
    if added:
        raise SchemaChangeError(f"columns not in the stored schema: {added}")
    retyped = [c for c, t in incoming.items() if kept[c] != t]
    if retyped:
        raise SchemaChangeError(f"columns whose type differs from the stored schema: {retyped}")
    return df.select(*[
        (F.col(f.name) if f.name in incoming else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in stored.fields
    ])


class TableStore:
    """Named tables under ``root``, published by commits (see the module's text)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.attached: dict[str, str] = {}
        self.log = CommitLog(spark, f"{self.root}/_commits")
        self._open: dict | None = None
        self._made: list[str] = []
        self._replaced: list[str] = []

    @classmethod
    def in_checkpoint_dir(cls, spark: SparkSession, label: str) -> "TableStore":
        """A store under the session's shared checkpoint folder."""
        return cls(spark, f"{checkpoint_dir(spark).rstrip('/')}/tables/{label}")

    def attach(self, name: str, path: str) -> "TableStore":
        """Make an existing parquet table (e.g. the landed input) readable under
        ``name`` without copying it; attached tables are never written."""
        self.attached[name] = path
        return self

    def _state(self) -> dict:
        if self._open is not None:
            return self._open
        return self.log.last()[1] or {"tables": {}, "marks": {}}

    @contextmanager
    def together(self, **marks: int | None) -> Iterator[None]:
        """Publish all tables written inside at once, or none if anything fails.

        ``marks`` are numbers kept in the same commit, such as the last load
        applied (see ``mark``). Reads inside see the new rows. Inside another
        ``together``, the outer one publishes.
        """
        if self._open is not None:
            yield
            self._open["marks"].update(marks)
            return
        number, state = self.log.last()
        self._open = state or {"tables": {}, "marks": {}}
        try:
            yield
            self._open["marks"].update(marks)
            self.log.add(number + 1, self._open)
        finally:
            self._open = None

    def mark(self, name: str) -> int | None:
        """A number stored by ``together``, or None."""
        return self._state()["marks"].get(name)

    def exists(self, name: str) -> bool:
        if name in self.attached:
            return self.log.exists(self.attached[name])
        return name in self._state()["tables"]

    def read(self, name: str) -> DataFrame:
        """The table as last committed. Later writes don't change what it returns."""
        if name in self.attached:
            return self.spark.read.format(self.fmt).load(self.attached[name])
        table = self._state()["tables"].get(name)
        if table is None:
            raise LookupError(f"no table {name} in {self.root}")
        schema = StructType.fromJson(table["schema"])
        if not table["folders"]:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{name}"
        rows = self.spark.read.format(self.fmt).schema(schema).option("basePath", base)
        return rows.load([f"{base}/{folder}" for folder in table["folders"]]).select(*schema.names)

    def _save(self, df: DataFrame, name: str, part: str | None = None) -> list[str]:
        """Write ``df`` to a new folder of table ``name``; returns its folder, or
        one folder for each value of column ``part``."""
        if name in self.attached:
            raise ValueError(f"table {name} is attached read-only from {self.attached[name]}")
        version = f"store_version=v{uuid.uuid4().hex}"
        target = f"{self.root}/{name}/{version}"
        writer = df.write.format(self.fmt)
        if part is None:
            writer.save(target)
            folders = [version]
        else:
            writer.partitionBy(part).save(target)
            folders = [f"{version}/{n}" for n in self.log.names(target) if n.startswith(f"{part}=")]
        self._made += [f"{name}/{folder}" for folder in folders]
        return folders

    def _set(self, name: str, schema: StructType, folders: list[str]) -> None:
        self._open["tables"][name] = {"schema": schema.jsonValue(), "folders": folders}

    def write(self, df: DataFrame, name: str, replace_schema: bool = True,
              sort_by: list[Column] | None = None) -> DataFrame:
        """Replace table ``name`` with the rows of ``df`` and return it read back.

        With ``replace_schema=False`` an existing table keeps its schema (see
        ``align_to_schema``). ``sort_by`` stores the rows in that order.
        """
        if not replace_schema and self.exists(name):
            df = align_to_schema(df, self.read(name).schema)
        if sort_by:
            df = df.orderBy(*sort_by)
        with self.together():
            self._set(name, df.schema, self._save(df, name))
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows to table ``name`` (created when missing, else its schema stays)."""
        with self.together():
            kept = []
            if self.exists(name):
                df = align_to_schema(df, self.read(name).schema)
                kept = self._open["tables"][name]["folders"]
            self._set(name, df.schema, kept + self._save(df, name))

    def replace_parts(self, df: DataFrame, name: str, part: str) -> None:
        """Replace the rows of every value of column ``part`` that ``df`` holds; the
        other values' rows stay where they are. Always use the same column for a table."""
        with self.together():
            new = self._save(df, name, part)
            values = {folder.rsplit("/", 1)[1] for folder in new}
            old = self._open["tables"].get(name, {"folders": []})["folders"]
            self._set(name, df.schema, [f for f in old if f.rsplit("/", 1)[1] not in values] + new)

    def drop_replaced(self) -> None:
        """Delete rows that this object wrote and has since replaced.

        Long-running jobs call it after each commit. What one call finds replaced,
        the next one deletes, so readers of the version before can finish.
        """
        for path in self._replaced:
            self.log.delete(f"{self.root}/{path}")
        current = {f"{name}/{folder}" for name, table in self._state()["tables"].items()
                   for folder in table["folders"]}
        self._replaced = [path for path in self._made if path not in current]
        self._made = [path for path in self._made if path in current]

    def row_count(self, name: str) -> int:
        return self.read(name).count()
