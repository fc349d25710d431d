"""A versioned table store with atomic multi-table commits.

Parquet folders cannot be updated in place, and a job that rewrites the table
it reads loses data when it fails half-way.  The store therefore never
overwrites or deletes anything: every write goes to a fresh attempt folder
``<root>/<table>/key=<key>/attempt=<id>``, and a write becomes visible only
when a row naming it is appended to the manifest ``<root>/_manifest``.  One
manifest append can name several tables, so they are published together or
not at all.  Attempts that never reach the manifest (a crash between the data
write and the commit) are simply ignored by readers.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType(), False),
        T.StructField("key", T.StringType(), False),
        T.StructField("attempt", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("note", T.StringType(), True),
        T.StructField("covers", T.ArrayType(T.LongType()), True),
    ]
)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- writing ---------------------------------------------------------
    def write_attempt(self, df: DataFrame, table: str, key: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new attempt folder and return the attempt id."""
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(self._path(table, key, attempt))
        return attempt

    def commit(self, entries: list[tuple[str, str, str]], note: str | None = None,
               covers: list[int] | None = None) -> None:
        """Publish the given (table, key, attempt) writes in one manifest append."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = [(t, k, a, now, note, covers) for t, k, a in entries]
        # a single file for all tables of the commit: readers see all of them or none
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_manifest"
        )

    def publish(self, tables: dict[str, DataFrame], key: str, note: str | None = None,
                covers: list[int] | None = None, written: list[tuple[str, str, str]] | None = None) -> None:
        """Write several tables under one key and publish them together, with attempts ``written`` before."""
        entries = [(name, key, self.write_attempt(df, name, key)) for name, df in tables.items()]
        self.commit(entries + (written or []), note, covers)

    def make_current(self, tables: list[str], key: str) -> bool:
        """Let readers of the newest data see the commit ``key`` of these tables; False if there is none.

        A commit that others have followed since is published again, without
        writing its data anew; the newest commit stays as it is.
        """
        found = {t: self._commits(t).get(key) for t in tables}
        if None in found.values():
            return False
        if any(self.latest_attempt(t) != (key, found[t][0]) for t in tables):
            self.commit([(t, key, found[t][0]) for t in tables])
        return True

    # -- reading ---------------------------------------------------------
    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/_manifest")
        except AnalysisException:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def _commits(self, table: str) -> dict[str, tuple]:
        """key -> (attempt, covers) of the first commit of every key of a table.

        The manifest holds one small row per commit, so it is read as rows
        and resolved here rather than planned as a distributed query.
        """
        try:
            manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/_manifest")
        except AnalysisException:
            return {}
        rows = manifest.filter(F.col("table") == table).select("key", "attempt", "committed_at", "covers").collect()
        first: dict[str, tuple] = {}
        for r in sorted(rows, key=lambda r: (r["committed_at"], r["attempt"])):
            first.setdefault(r["key"], (r["attempt"], r["covers"]))
        return first

    def committed_marks(self, table: str) -> list[str]:
        """Committed keys of a table, oldest first."""
        return sorted(self._commits(table))

    def covered(self, table: str) -> set[int]:
        """Every id listed as covered by a commit of the table."""
        return {i for _, covers in self._commits(table).values() for i in (covers or [])}

    def commits_since(self, table: str, marker: str) -> dict[str, tuple]:
        """key -> (attempt, covers) of the table's commits after the newest commit of the table ``marker``."""
        rows = self.manifest().filter(F.col("table").isin(table, marker)).collect()
        start = max((r["committed_at"] for r in rows if r["table"] == marker), default=datetime.min)
        return {r["key"]: (r["attempt"], r["covers"]) for r in rows if r["table"] == table and r["committed_at"] > start}

    def read_since(self, table: str, marker: str) -> DataFrame | None:
        """The data of all the table's commits after the newest commit of ``marker``."""
        paths = [self._path(table, key, attempt) for key, (attempt, _) in sorted(self.commits_since(table, marker).items())]
        return self.spark.read.parquet(*paths) if paths else None

    def read_covering(self, table: str, ids: list[int]) -> DataFrame | None:
        """The data of all the table's commits that cover any of ``ids``."""
        wanted = set(ids)
        paths = [self._path(table, key, attempt) for key, (attempt, covers) in sorted(self._commits(table).items())
                 if wanted.intersection(covers or [])]
        return self.spark.read.parquet(*paths) if paths else None

    def is_committed(self, table: str, key: str) -> bool:
        return key in self._commits(table)

    def latest(self, table: str) -> DataFrame | None:
        """The data of a table's newest commit."""
        newest = self.latest_attempt(table)
        return None if newest is None else self.read_attempt(table, *newest)

    def latest_attempt(self, table: str) -> tuple[str, str] | None:
        """Key and attempt of a table's newest commit."""
        rows = self.manifest().filter(F.col("table") == table)
        newest = rows.orderBy(F.desc("committed_at"), F.desc("attempt")).select("key", "attempt").first()
        return None if newest is None else tuple(newest)

    def read(self, table: str, key: str | None = None) -> DataFrame | None:
        """Read the committed data of one key, or of all keys when key is None."""
        commits = self._commits(table)
        keys = [key] if key is not None else sorted(commits)
        paths = [self._path(table, k, commits[k][0]) for k in keys if k in commits]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def read_attempt(self, table: str, key: str, attempt: str) -> DataFrame:
        """Read an attempt written by this job before it is committed."""
        return self.spark.read.parquet(self._path(table, key, attempt))

    def _path(self, table: str, key: str, attempt: str) -> str:
        return f"{self.root}/{table}/key={key}/attempt={attempt}"
