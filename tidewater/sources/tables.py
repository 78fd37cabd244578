"""Reading tables, and a warehouse that appends and replaces them without deleting.

Input tables are Parquet files named ``<root>/<name>.parquet``. A :class:`Warehouse`
holds the tables a job writes. Each table is an ordered list of segments recorded in
numbered manifest files:

* ``append``: a Parquet folder whose rows are added to the table;
* ``replace``: a Parquet folder that becomes the whole table;
* ``delete``: a Parquet folder of key rows; earlier rows matching a key are dropped;
* ``mark``: no rows, only a tag recording that a run happened (an empty append).

A table that the warehouse has not written yet starts from its input file, if one
exists. New data is always written before the manifest that makes it visible, so a
job that dies half way leaves the table as it was. Nothing is ever removed, which
also makes every earlier version readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read input table ``name`` under ``root`` with its explicit schema."""
    schema = schema or TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` on any Hadoop file system."""
    fs, jpath = _hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes under another name and renames, so that readers never see half a file.

    Fails if ``path`` exists: another writer took this version. File systems whose rename is
    not atomic, such as plain object stores, need one writer per table.
    """
    fs, jpath = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    unfinished = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.unfinished")
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    keep = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(unfinished), fs.makeQualified(jpath), keep)


def _read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


class Warehouse:
    """Writable tables in folder ``location``, seeded from input tables under ``inputs``."""

    def __init__(self, spark: SparkSession, location: str, inputs: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.inputs = inputs

    # -- manifest -------------------------------------------------------------
    def _manifest_dir(self, name: str) -> str:
        return f"{self.location}/{name}/_manifest"

    def _entries(self, name: str) -> list[dict]:
        versions = [n for n in list_names(self.spark, self._manifest_dir(name)) if n.endswith(".json")]
        if not versions:
            return []
        latest = max(versions)
        return json.loads(_read_text(self.spark, f"{self._manifest_dir(name)}/{latest}"))["entries"]

    def _commit(self, name: str, entries: list[dict]) -> None:
        versions = [n for n in list_names(self.spark, self._manifest_dir(name)) if n.endswith(".json")]
        nxt = (int(max(versions).split(".")[0]) + 1) if versions else 1
        _write_text(self.spark, f"{self._manifest_dir(name)}/{nxt:08d}.json", json.dumps({"entries": entries}))

    def _seed(self, name: str) -> list[dict]:
        if self.inputs and path_exists(self.spark, table_path(self.inputs, name)):
            return [{"op": "append", "path": table_path(self.inputs, name), "tag": "input"}]
        return []

    def _current(self, name: str) -> list[dict]:
        entries = self._entries(name)
        return entries if entries else self._seed(name)

    def _new_segment(self, name: str, df: DataFrame) -> str:
        path = f"{self.location}/{name}/segment-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    # -- reading ----------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self._current(name))

    def tags(self, name: str) -> set[str]:
        return {e.get("tag") for e in self._current(name) if e.get("tag")}

    def segments(self, name: str, tag_prefix: str = "") -> list[str]:
        """Paths of the appended segments whose tag starts with ``tag_prefix``."""
        return [e["path"] for e in self._current(name)
                if e["op"] in ("append", "replace") and (e.get("tag") or "").startswith(tag_prefix)]

    def tagged(self, name: str, tag: str) -> list[str]:
        """Paths of the appended segments with exactly this tag."""
        return [e["path"] for e in self._current(name) if e["op"] in ("append", "replace") and e.get("tag") == tag]

    def state(self, name: str) -> str:
        """Names the rows that the table has now; every later write that changes them gives another name."""
        return next((e["path"] for e in reversed(self._current(name)) if e["op"] != "mark"), "")

    def changes_since(self, name: str, state: str) -> tuple[list[str], list[str]] | None:
        """Paths of the rows added and of the keys deleted since the table had ``state``.

        None if it never had, or was replaced since.
        """
        entries = [e for e in self._current(name) if e["op"] != "mark"]
        known = next((i for i, e in enumerate(entries) if e["path"] == state), None)
        later = entries[known + 1 :] if known is not None else []
        if known is None or any(e["op"] == "replace" for e in later):
            return None
        return [e["path"] for e in later if e["op"] == "append"], [e["path"] for e in later if e["op"] == "delete"]

    def latest_tag(self, name: str) -> str | None:
        """The tag of the table's last write."""
        return next((e.get("tag") for e in reversed(self._current(name))), None)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table as of its latest manifest; an empty frame if it was never written.

        Stored tables are read with their declared schema; a table this package
        writes for itself (a report, an extract) is read with the schema it was
        written with.
        """
        schema = schema or TABLES.get(name)
        if schema is None:
            return self._read_own(name)
        reader = self.spark.read.schema(schema)
        df, paths = None, []

        def with_appends() -> DataFrame | None:
            if not paths:
                return df
            part = reader.parquet(*paths)
            return part if df is None else df.unionByName(part)

        for entry in self._current(name):
            if entry["op"] == "replace":
                df, paths = None, [entry["path"]]
            elif entry["op"] == "append":
                paths.append(entry["path"])
            elif entry["op"] == "delete":
                df, paths = with_appends(), []
                if df is not None:
                    df = df.join(self.spark.read.parquet(entry["path"]), on=entry["on"], how="left_anti")
        df = with_appends()
        if df is None:
            df = self.spark.createDataFrame([], schema)
        return df.select(*[f.name for f in schema.fields])

    def _read_own(self, name: str) -> DataFrame:
        entries = self._current(name)
        last_replace = max((i for i, e in enumerate(entries) if e["op"] == "replace"), default=-1)
        paths = [e["path"] for e in entries[last_replace if last_replace >= 0 else 0:]
                 if e["op"] in ("append", "replace")]
        if not paths:
            raise ValueError(f"table {name} has never been written")
        return self.spark.read.parquet(*paths)

    # -- writing ----------------------------------------------------------------
    def append(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Add the rows of ``df``; returns them as written.

        An empty result is not committed, so a load that finds nothing new leaves
        the table's manifest as it was (its ``tag`` is still recorded).
        """
        path = self._new_segment(name, df)
        written = self.spark.read.schema(df.schema).parquet(path)
        entry = {"op": "append", "path": path, "tag": tag}
        if written.isEmpty():
            if tag is None:
                return written
            entry = {"op": "mark", "path": path, "tag": tag}
        self._commit(name, self._current(name) + [entry])
        return written

    def replace(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Make ``df`` the whole table; the new rows are written before the switch."""
        path = self._new_segment(name, df)
        self._commit(name, [{"op": "replace", "path": path, "tag": tag}])
        return self.spark.read.schema(df.schema).parquet(path)

    def compact(self, name: str, schema: T.StructType | None = None, files: int | None = None) -> DataFrame:
        """Rewrite the table as it reads now into one segment and switch to it.

        A table that grows by many small appends (one per stream micro-batch) reads
        as a union of all of them; compacting turns it back into one scan. Tags of
        earlier runs are kept, so replays are still recognised. Old segments stay on
        disk like every other superseded version.
        """
        entries = self._current(name)
        current = self.read(name, schema)
        if files:
            current = current.repartition(files)
        path = self._new_segment(name, current)
        marks = [{"op": "mark", "path": e["path"], "tag": e["tag"]} for e in entries if e.get("tag")]
        self._commit(name, [{"op": "replace", "path": path, "tag": "compacted"}] + marks)
        return self.read(name, schema)

    def replace_keys(self, name: str, keys: DataFrame, on: Iterable[str], df: DataFrame,
                     tag: str | None = None) -> None:
        """Drop every row matching a row of ``keys`` on ``on``, then add ``df``.

        Both the replacement rows and the key list are written before one commit
        switches to them, so readers see either the old or the new table.
        """
        on = list(on)
        data_path = self._new_segment(name, df)
        keys_path = self._new_segment(name, keys.select(*on).distinct())
        self._commit(name, self._current(name) + [
            {"op": "delete", "path": keys_path, "on": on},
            {"op": "append", "path": data_path, "tag": tag},
        ])
