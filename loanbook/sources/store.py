"""A folder of Parquet tables whose writes become visible only when committed.

Each write lands in a fresh sub-folder; a one-line entry appended to the
folder's write log then makes it part of its table. A reader sees a table as
the folders committed since the table was last created or replaced, so a job
that dies half way through a write leaves nothing visible behind, and a
restarted job can ask which of its steps were already committed.

The log is a folder of small JSON files, written through the Hadoop file system
API Spark itself uses (so any scheme Spark can write to works) and read back
with Spark's JSON reader. It assumes one writer at a time.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.schemas import struct

LOG_SCHEMA = struct(
    "seq bigint, action string, table_name string, path string, schema_ddl string, "
    "rows bigint, max_id bigint, run_id string, step string, committed_at string"
)


@dataclass(frozen=True)
class Commit:
    seq: int
    action: str  # 'create', 'append' or 'replace'
    table_name: str
    path: str | None
    schema_ddl: str | None
    rows: int
    max_id: int | None
    run_id: str | None
    step: str | None


class TableStore:
    """Committed Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[Commit] | None = None
        self._written: set[str] = set()

    # ----------------------------------------------------------------- log
    @property
    def log_path(self) -> str:
        return f"{self.root}/txlog"

    def commits(self) -> list[Commit]:
        if self._log is None:
            rows = []
            if self._path_exists(self.log_path):
                rows = self.spark.read.schema(LOG_SCHEMA).json(self.log_path).collect()
            self._log = sorted(
                (
                    Commit(r.seq, r.action, r.table_name, r.path, r.schema_ddl, r.rows or 0,
                           r.max_id, r.run_id, r.step)
                    for r in rows
                ),
                key=lambda c: c.seq,
            )
        return self._log

    def _commit(self, **fields) -> Commit:
        return self._commit_many([fields])[0]

    def _commit_many(self, entries: list[dict]) -> list[Commit]:
        """Append entries to the log as one file: all of them take effect together.

        The file is written under a hidden name and renamed into place, so readers
        see either the whole commit or none of it; the sequence number in the name
        makes a second concurrent writer fail instead of interleaving."""
        log = self.commits()
        seq = (log[-1].seq + 1) if log else 1
        now = _dt.datetime.now(_dt.timezone.utc).isoformat()
        made, lines = [], []
        for i, fields in enumerate(entries):
            entry = Commit(seq=seq + i, **fields)
            made.append(entry)
            record = dict(entry.__dict__, committed_at=now)
            lines.append(json.dumps(record))
        name = f"{seq:012d}.json"
        self._write_new_file(f"{self.log_path}/{name}", "\n".join(lines) + "\n")
        log.extend(made)
        return made

    def _write_new_file(self, path: str, text: str) -> None:
        fs, target = self._filesystem(path)
        tmp = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            target.getParent(), "." + target.getName() + ".tmp"
        )
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        # Some file systems let rename replace an existing file; never replace a commit.
        if fs.exists(target) or not fs.rename(tmp, target):
            raise RuntimeError(f"could not commit {path}: another writer committed first")

    def _state(self, table: str) -> tuple[str | None, list[Commit]]:
        """Schema and live commits of a table (after its latest create or replace)."""
        schema_ddl, live = None, []
        for c in self.commits():
            if c.table_name != table:
                continue
            if c.action in ("create", "replace"):
                schema_ddl, live = c.schema_ddl, []
                if c.action == "replace":
                    live.append(c)
            elif c.action == "append":
                live.append(c)
        return schema_ddl, live

    # ---------------------------------------------------------- table ops
    def exists(self, table: str) -> bool:
        return self._state(table)[0] is not None

    def create(self, table: str, schema: T.StructType, run_id: str | None = None,
               step: str | None = None) -> None:
        """(Re)create a table as empty."""
        self.create_many({table: schema}, run_id=run_id, step=step)

    def create_many(self, schemas: dict[str, T.StructType], run_id: str | None = None,
                    step: str | None = None) -> None:
        """(Re)create several tables as empty, in one commit."""
        self._commit_many([
            dict(action="create", table_name=t, path=None, schema_ddl=_ddl(schema), rows=0,
                 max_id=None, run_id=run_id, step=f"{step}:{t}" if step else None)
            for t, schema in schemas.items()
        ])

    def new_path(self, table: str) -> str:
        return f"{self.root}/data/{table}/{uuid.uuid4().hex}"

    def write_files(self, df: DataFrame, path: str, partition_by: list[str] | None = None,
                    id_col: str | None = None) -> tuple[int, int | None]:
        """Write ``df`` to a fresh folder (not yet committed); returns rows and max id."""
        metrics = [F.count(F.lit(1)).alias("rows")]
        if id_col:
            metrics.append(F.max(id_col).alias("max_id"))
        obs = Observation()
        writer = df.observe(obs, *metrics).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._written.add(path)
        got = obs.get
        return int(got.get("rows") or 0), (got.get("max_id") if id_col else None)

    def commit_files(self, table: str, path: str, rows: int, max_id: int | None = None,
                     schema: T.StructType | None = None, replace: bool = False,
                     run_id: str | None = None, step: str | None = None) -> Commit:
        """Make files written by :meth:`write_files` part of ``table``."""
        if replace:
            if schema is None:
                raise ValueError("replacing a table needs its schema")
            return self._commit(action="replace", table_name=table, path=path,
                                schema_ddl=_ddl(schema), rows=rows, max_id=max_id,
                                run_id=run_id, step=step)
        if not self.exists(table):
            raise ValueError(f"table {table} does not exist in {self.root}")
        return self._commit(action="append", table_name=table, path=path, schema_ddl=None,
                            rows=rows, max_id=max_id, run_id=run_id, step=step)

    def schema(self, table: str) -> T.StructType:
        schema_ddl, _ = self._state(table)
        if schema_ddl is None:
            raise ValueError(f"table {table} does not exist in {self.root}")
        return T.StructType.fromDDL(schema_ddl)

    def align(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` in the table's column order and types, matched by name; columns the
        table has and ``df`` lacks become NULL, extra columns are dropped."""
        present = set(df.columns)
        return df.select(*[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.schema(table).fields
        ])

    def append(self, table: str, df: DataFrame, id_col: str | None = None,
               run_id: str | None = None, step: str | None = None) -> Commit:
        """Append rows by column name (see :meth:`align`) and commit them."""
        path = self.new_path(table)
        rows, max_id = self.write_files(self.align(table, df), path, id_col=id_col)
        return self.commit_files(table, path, rows, max_id, run_id=run_id, step=step)

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
                run_id: str | None = None, step: str | None = None) -> Commit:
        """Overwrite a table with ``df``: readers switch to the new files at commit."""
        path = self.new_path(table)
        rows, _ = self.write_files(df, path, partition_by=partition_by)
        return self.commit_files(table, path, rows, schema=df.schema, replace=True,
                                 run_id=run_id, step=step)

    def read(self, table: str) -> DataFrame:
        """The committed rows of ``table`` in its schema's column order. A table written
        with ``partition_by`` is read from its one replaced folder (partition columns
        recovered from the folder names); appends are never partitioned."""
        schema_ddl, live = self._state(table)
        if schema_ddl is None:
            raise ValueError(f"table {table} does not exist in {self.root}")
        schema = T.StructType.fromDDL(schema_ddl)
        paths = [c.path for c in live if c.rows > 0]
        if not paths:
            return self.spark.createDataFrame([], schema)
        # Appended folders are never partitioned, so one multi-path scan reads them all.
        df = self.spark.read.schema(schema).parquet(*paths)
        return df.select(*[F.col(f.name) for f in schema.fields])

    def _filesystem(self, path: str):
        """Hadoop file system and path object for ``path`` (any scheme Spark reads)."""
        sc = self.spark.sparkContext
        hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath

    def _path_exists(self, path: str) -> bool:
        fs, hpath = self._filesystem(path)
        return bool(fs.exists(hpath))

    def remove_own_folder(self, path: str) -> None:
        """Delete a folder this store wrote in the current run and never committed."""
        if not path.startswith(self.root + "/data/") or any(c.path == path for c in self.commits()):
            raise ValueError(f"refusing to remove {path}")
        fs, hpath = self._filesystem(path)
        fs.delete(hpath, True)

    def remove_replaced(self, table: str) -> None:
        """Delete the files of ``table`` that no reader sees any more.

        Only files written through this object are deleted; raises, before deleting any,
        when an earlier run left others, whose folders its owner must remove."""
        live = {c.path for c in self._state(table)[1]}
        stale = {c.path for c in self.commits() if c.table_name == table and c.path} - live
        if others := sorted(stale - self._written):
            raise RuntimeError(f"{table} has replaced files of earlier runs: {', '.join(others)}")
        for path in stale:
            fs, hpath = self._filesystem(path)
            fs.delete(hpath, True)

    def row_count(self, table: str) -> int:
        return sum(c.rows for c in self._state(table)[1])

    def max_id(self, table: str) -> int:
        """Largest surrogate id stored (0 when empty), tracked at commit time."""
        ids = [c.max_id for c in self._state(table)[1] if c.max_id is not None]
        return max(ids) if ids else 0

    def committed_steps(self, run_id: str) -> dict[str, Commit]:
        return {c.step: c for c in self.commits() if c.run_id == run_id and c.step}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
