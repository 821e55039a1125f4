"""The version log of a published table.

A table is a folder of writes. Each write has a folder of its own, and a version
file lists, for every partition, the writes that hold its rows. Publishing is one
rename of a finished version file, so readers see a write whole or not at all,
and rows read through an earlier version stay where they are.

    engagement_history/
      _versions/0000000001.json, 0000000002.json, ...      the highest number is current
      _write=5f0c.../period_current=2026-02-23/part-...
      _write=91ab.../period_current=2026-03-02/part-...
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Version:
    """What a table held after one write.

    `parts` maps each partition (`column=value`, or '' in a table without
    partitions) to the writes that hold its rows. `note` is kept for the writer,
    such as how far a load has come.
    """

    schema: dict
    partition_by: str | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    changed: list[str] = field(default_factory=list)
    note: dict = field(default_factory=dict)
    written: float = 0.0

    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def folders(self, partitions: list[str] | None = None) -> list[str]:
        """Folders, below the table's own, of all partitions or of those given."""
        chosen = self.parts if partitions is None else [p for p in partitions if p in self.parts]
        return [f"_write={write}/{part}".rstrip("/") for part in chosen for write in self.parts[part]]


class Files:
    """File operations on whatever storage a path lies on."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark._jvm
        self.gateway = spark.sparkContext._gateway
        self.conf = spark._jsc.hadoopConfiguration()

    def at(self, path: str):
        """The file system of a path, and the path in full."""
        found = self.jvm.org.apache.hadoop.fs.Path(path)
        system = found.getFileSystem(self.conf)
        return system, system.makeQualified(found)

    def names(self, folder: str) -> list[str]:
        system, path = self.at(folder)
        return [s.getPath().getName() for s in system.listStatus(path)] if system.exists(path) else []

    def size(self, folder: str) -> tuple[int, int]:
        """Number and bytes of the data files directly in a folder."""
        system, path = self.at(folder)
        lengths = [s.getLen() for s in system.listStatus(path) if s.getPath().getName().startswith("part-")]
        return len(lengths), sum(lengths)

    def text(self, path: str) -> str:
        system, found = self.at(path)
        stream = system.open(found)
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, text: str) -> bool:
        """Create a file whole, or return False and leave it alone if there is one already."""
        draft_path = f"{path.rsplit('/', 1)[0]}/.{uuid4().hex}"
        system, draft = self.at(draft_path)
        stream = system.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        target = self.at(path)[1]
        context = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), self.conf)
        keep_existing = self.gateway.new_array(getattr(self.jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            context.rename(draft, target, keep_existing)
        except Py4JJavaError as error:
            system.delete(draft, False)
            if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
                raise
            return False
        return True

    def delete(self, folder: str) -> None:
        system, path = self.at(folder)
        system.delete(path, True)


class VersionLog:
    """The versions of the table in one folder."""

    def __init__(self, files: Files, table: str):
        self.files, self.folder = files, f"{table}/_versions"

    def numbers(self) -> list[int]:
        return sorted(int(n.split(".")[0]) for n in self.files.names(self.folder) if n.endswith(".json") and not n.startswith("."))

    def get(self, number: int) -> Version:
        return Version(**json.loads(self.files.text(self._path(number))))

    def latest(self) -> tuple[int, Version | None]:
        numbers = self.numbers()
        return (numbers[-1], self.get(numbers[-1])) if numbers else (0, None)

    def commit(self, change: Callable[[Version | None], Version]) -> Version:
        """Publish `change` of the current version. If another writer was faster, its version is changed instead."""
        while True:
            number, current = self.latest()
            new = replace(change(current), written=time.time())
            if self.files.create(self._path(number + 1), json.dumps(new.__dict__)):
                return new

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:010d}.json"
