"""Directory operations on any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_NAME = f"scratch_{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Folder:
    """A directory that may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._location).isFile()

    def is_stream_output(self) -> bool:
        """Check for a file sink metadata log. If one exists, readers see only the logged files."""
        return (self / "_spark_metadata").exists()

    def create(self) -> None:
        if not self._files.mkdirs(self._location):
            raise OSError(f"could not create {self.path}")

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since a stream's directory can grow to many thousands of entries.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def move_to(self, target: Folder) -> None:
        """Rename the directory. The target's parent must exist, and the target must not."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def add_once(self, name: str, df: DataFrame) -> None:
        """Idempotently write `df` to the subdirectory `name`, skipping the write if it exists.

        Files are written to a hidden staging directory that is then renamed, so they become
        visible atomically. A retry still evaluates `df`, because a stateful stream only commits
        state for fully consumed batches.
        """
        target = self / name
        if target.exists():
            df.write.format("noop").mode("append").save()
            return
        staging_dir = self / f"_pending-{uuid.uuid4().hex}"
        df.write.parquet(staging_dir.path)
        staging_dir.move_to(target)


class ScratchFolder(Folder):
    """A temporary directory owned by this process, and so the only kind that can be removed.

    Without a `name`, it is the root of this process's scratch directories under `parent`.
    """

    def __init__(self, spark: SparkSession, parent: str, name: str = ""):
        super().__init__(spark, f"{parent}/{_SCRATCH_NAME}/{name}")

    def remove(self) -> None:
        self._files.delete(self._location, True)
