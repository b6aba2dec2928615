"""Durable step outputs under the shared checkpoint folder.

Parquet has no row-level update, so every step writes the next version of its
table to a new folder and later steps read that folder back. A write goes to
a fresh attempt folder; the step is committed by creating an empty marker file
whose name holds the attempt's, so a marker is there in full or not at all. Nothing is ever deleted or overwritten: a step interrupted
before its marker leaves an unreferenced attempt, and a restart with the same
run id writes a new one. Reading committed outputs back also cuts the plan
lineage, so a lost executor only recomputes the current step.
"""

from __future__ import annotations

import base64
import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio import fs
from folio.session import checkpoint_dir

_MARKER = "_COMMITTED-"
_VALUE = "_VALUE-"
# Ids are random hexadecimal text, which this codec halves and Spark's default one leaves as it is.
COMPRESSION = "zstd"


class Workspace:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, job: str, run_id: str | None = None) -> "Workspace":
        """A workspace for one run of a job under the session's checkpoint folder.

        Passing the run id of an interrupted run resumes it.
        """
        base = checkpoint_dir(spark).rstrip("/")
        return cls(spark, f"{base}/folio/{job}/{run_id or uuid.uuid4().hex}")

    def child(self, *parts: str) -> "Workspace":
        return Workspace(self.spark, self.path(*parts))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def exists(self, p: str) -> bool:
        return fs.exists(self.spark, p)

    def committed(self, name: str) -> str | None:
        """Folder of the committed attempt of `name`, or None."""
        attempt = self._marked(name, _MARKER)
        return None if attempt is None else self.path(name, attempt)

    def _marked(self, name: str, kind: str) -> str | None:
        """What the markers of one kind say; the first by name if two writers made one each."""
        names = fs.list_names(self.spark, self.path(name))
        return next((n.removeprefix(kind) for n in names if n.startswith(kind)), None)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        where = self.committed(name)
        if where is None:
            raise FileNotFoundError(f"{self.path(name)} has no committed output")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(where)

    def write(self, df: DataFrame, name: str, counts: dict[str, Column] | None = None) -> DataFrame:
        """Write `df` as the committed output `name` and return it read back.

        `counts` names conditions. The rows that meet each are counted while they are written, and the
        numbers are committed with the output (see `counts`).
        """
        attempt = f"attempt-{uuid.uuid4().hex}"
        if counts:
            seen = Observation()
            df = df.observe(seen, *[F.count(F.when(c, 1)).alias(n) for n, c in counts.items()])
        df.write.mode("errorifexists").parquet(self.path(name, attempt), compression=COMPRESSION)
        if counts:
            self.put_value(f"{name}/counts-{attempt}", json.dumps(seen.get))
        fs.create_empty(self.spark, self.path(name, _MARKER + attempt))
        return self.read(name, df.schema)

    def counts(self, name: str) -> dict[str, int]:
        """What was counted while the committed output `name` was written."""
        return json.loads(self.get_value(f"{name}/counts-{self._marked(name, _MARKER)}") or "{}")

    def step(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The committed output `name`, computing and writing it only if absent."""
        if self.committed(name) is not None:
            return self.read(name)
        return self.write(build(), name)

    def put_value(self, name: str, text: str) -> None:
        """Record a small text value (a count, a time) once, in the name of an empty file."""
        if self.get_value(name) is None:
            fs.create_empty(
                self.spark, self.path(name, _VALUE + base64.urlsafe_b64encode(text.encode()).decode())
            )

    def get_value(self, name: str) -> str | None:
        value = self._marked(name, _VALUE)
        return None if value is None else base64.urlsafe_b64decode(value).decode()
