"""A folder of published tables that readers only ever see complete.

Parquet folders have no transactions, so every write goes to a fresh version
folder that no reader looks at, and only then is a small commit file added
that names the folders making up each table. A reader takes the newest
commit. A job that dies half-way leaves an unnamed version folder and no
commit, so readers keep seeing the previous complete tables; several tables
published under one commit appear together or not at all.

Layout under ``root``::

    {group}/v-{version}/{table}/part-*.parquet
    {group}/_commits/{number}.json      {"tables": {table: [folders]}, "meta": {...}}

Commits are numbered and a number is given once, so of two writers at a time the
second starts again from the first one's commit; the largest number is the newest.
That needs a file system which refuses to rename a file to a name that is taken: HDFS,
ABFS or a shared mount. On an object store without that, such as S3, all writes to one
group must come from one job at a time. Old versions are kept; pruning them is left to
the operator's retention policy.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._written: set[str] = set()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._io = jvm.org.apache.commons.io.IOUtils
        self._context = jvm.org.apache.hadoop.fs.FileContext
        self._rename_option = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")

    # -- file system helpers -------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _create_text(self, path: str, text: str) -> bool:
        """Create ``path`` whole and in one step; False if it exists, which leaves it as it is."""
        fs, dest = self._fs(path)
        part = self._Path(dest.getParent(), f".{dest.getName()}.{uuid.uuid4().hex}.tmp")
        out = fs.create(part, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        try:
            if fs.getScheme() == "file":  # here a rename would replace the other file
                os.link(part.toUri().getPath(), dest.toUri().getPath())
                fs.delete(part, False)
            else:
                options = self.spark.sparkContext._gateway.new_array(self._rename_option, 0)
                self._context.getFileContext(dest.toUri(), self._conf).rename(part, dest, options)
            return True
        except (OSError, Py4JJavaError):
            fs.delete(part, False)
            if not fs.exists(dest):
                raise
            return False

    def _read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _commits(self, group: str) -> list[str]:
        fs, p = self._fs(f"{self.root}/{group}/_commits")
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return sorted(n for n in names if n.endswith(".json") and not n.startswith("."))

    # -- public API ----------------------------------------------------------
    def location(self, group: str) -> str:
        return f"{self.root}/{group}"

    def new_version(self) -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def commit_info(self, group: str) -> dict | None:
        commits = self._commits(group)
        if not commits:
            return None
        return self._commit(group, commits[-1])

    def _commit(self, group: str, name: str) -> dict:
        return json.loads(self._read_text(f"{self.root}/{group}/_commits/{name}"))

    def exists(self, group: str, table: str | None = None) -> bool:
        info = self.commit_info(group)
        return info is not None and (table is None or table in info["tables"])

    def meta(self, group: str) -> dict:
        info = self.commit_info(group)
        return dict(info["meta"]) if info else {}

    def write_version(self, group: str, frames: dict[str, DataFrame],
                      version: str | None = None) -> dict[str, list[str]]:
        """Write every frame to a folder of a new, not yet visible version, all at the same time."""
        version = version or self.new_version()
        folders = {name: [f"v-{version}/{name}"] for name in frames}

        def write(name: str) -> None:
            path = f"{self.root}/{group}/{folders[name][0]}"
            self._written.add(path)
            frames[name].write.mode("errorifexists").parquet(path, compression="zstd")

        with ThreadPoolExecutor(max(1, len(frames))) as pool:
            list(pool.map(write, frames))
        return folders

    def discard(self, group: str, folders: dict[str, list[str]]) -> None:
        """Delete those of ``folders`` that this store object wrote and no reader is given now."""
        info = self.commit_info(group) or {"tables": {}}
        current = {rel for parts in info["tables"].values() for rel in parts}
        for path in {f"{self.root}/{group}/{rel}" for parts in folders.values() for rel in parts
                     if rel not in current} & self._written:
            fs, folder = self._fs(path)
            fs.delete(folder, True)
            if not fs.listStatus(folder.getParent()):
                fs.delete(folder.getParent(), False)

    def rewrite(self, group: str, frames: dict[str, DataFrame]) -> list[str]:
        """Replace some tables of ``group`` and delete their old files; the others stay.

        Only files that this store object wrote are deleted. The folders of older runs that
        held these tables are returned, for whoever may delete them.
        """
        old: dict[str, list[str]] = {}
        folders = self.write_version(group, frames)

        def swapped(info: dict) -> dict:
            old.update({name: info["tables"].get(name, []) for name in frames})
            return {**info, "tables": {**info["tables"], **folders}}

        self.change(group, swapped)
        self.discard(group, old)
        older = [self._commit(group, name)["tables"] for name in self._commits(group)]
        held = {rel for tables in older for name in frames for rel in tables.get(name, [])} - {
            rel for parts in folders.values() for rel in parts}
        exists = lambda path: self._fs(path)[0].exists(self._Path(path))
        return sorted(path for path in (f"{self.root}/{group}/{rel}" for rel in held) if exists(path))

    def read_version(self, group: str, folders: dict[str, list[str]]) -> dict[str, DataFrame]:
        """Tables that :meth:`write_version` wrote, published or not."""
        return {name: self.spark.read.parquet(*[f"{self.location(group)}/{part}" for part in parts])
                for name, parts in folders.items()}

    def commit(self, group: str, folders: dict[str, list[str]], meta: dict | None = None,
               keep_others: bool = False) -> None:
        """Make the named folders the current tables of ``group`` in one step."""
        self.change(group, lambda info: {
            "tables": {**(info["tables"] if keep_others else {}), **folders}, "meta": meta or {}})

    def change(self, group: str, change: Callable[[dict], dict]) -> None:
        """Commit what ``change`` makes of the newest commit, ``{"tables": ..., "meta": ...}``.

        If another writer commits first, ``change`` is called again with that commit, so
        what it checks still holds when its result appears. An error in it commits nothing.
        """
        done = False
        while not done:
            commits = self._commits(group)
            newest = self._commit(group, commits[-1]) if commits else {"tables": {}, "meta": {}}
            number = int(commits[-1][:20]) + 1 if commits else 1
            done = self._create_text(f"{self.root}/{group}/_commits/{number:020d}.json",
                                    json.dumps(change(newest), sort_keys=True))

    def publish(self, group: str, frames: dict[str, DataFrame], meta: dict | None = None) -> None:
        """Replace the tables of ``group`` with ``frames``, all together."""
        self.commit(group, self.write_version(group, frames), meta)

    def append(self, group: str, table: str, df: DataFrame, meta: dict | None = None) -> None:
        """Add ``df`` as a further folder of ``table``; earlier folders stay."""
        self.add_folders(group, table, self.write_version(group, {table: df})[table], meta)

    def add_folders(self, group: str, table: str, folders: list[str], meta: dict | None = None,
                    check: Callable[[list[str]], None] | None = None) -> None:
        """Commit written folders as further parts of ``table``.

        ``check`` gets the parts that the table has at that moment, and refuses by an error.
        """
        def added(info: dict) -> dict:
            stored = info["tables"].get(table, [])
            if check:
                check(stored)
            return {"tables": {**info["tables"], table: stored + folders}, "meta": {**info["meta"], **(meta or {})}}

        self.change(group, added)

    def paths(self, group: str, table: str) -> list[str]:
        info = self.commit_info(group)
        if info is None or table not in info["tables"]:
            raise FileNotFoundError(f"no published table {group}/{table} under {self.root}")
        return [f"{self.root}/{group}/{rel}" for rel in info["tables"][table]]

    def read(self, group: str, table: str | None = None) -> DataFrame:
        return self.spark.read.parquet(*self.paths(group, table or group))
