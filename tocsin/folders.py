"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter, SparkSession


class Folder:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def files(self) -> list[tuple[str, int, int]]:
        """Return the name, modification time in epoch milliseconds and size of each file."""
        return [
            (status.getPath().getName(), status.getModificationTime(), status.getLen())
            for status in self._files.listStatus(self._location)
            if status.isFile()
        ]

    def copy_to(self, target: Folder) -> bool:
        """Copy this file atomically via a staging path. Return False if the source no longer exists."""
        staging = Folder(self.spark, f"{target.path}-{uuid.uuid4().hex}")
        copy_args = (self._files, self._location, staging._files, staging._location)
        try:
            self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
                *copy_args, False, self._files.getConf()
            )
        except Py4JJavaError:
            if self.exists():
                raise
            return False
        staging._files.rename(staging._location, target._location)
        return True

    def numbers(self, partition_key: str) -> list[int]:
        """Return the integer values of the ``partition_key=N`` subfolders in ascending order."""
        if not self.exists():
            return []
        names = [
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        ]
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{partition_key}=")
        )

    def publish(self, name: str, writer: DataFrameWriter) -> PublishedFolder:
        """Publish a new subfolder atomically by writing to a hidden staging folder and renaming it.

        Like a streaming checkpoint, this requires a file system with atomic directory renames.
        """
        staging_name = f"_staging-{uuid.uuid4().hex}"
        staging = self.child(staging_name)
        target = PublishedFolder(self.spark, f"{self.path}/{name}")
        try:
            writer.save(staging.path)
            renamed = not target.exists() and self._files.rename(
                staging._location, target._location
            )
            # If a concurrent writer created the target, rename moves the staging folder into it instead of failing.
            if not renamed or target.child(staging_name).exists():
                raise FileExistsError(f"another writer published {target.path} first")
        finally:
            self._files.delete(staging._location, True)
        return target


class PublishedFolder(Folder):
    """A folder that this process wrote and is therefore allowed to delete."""

    def retire(self) -> None:
        self._files.delete(self._location, True)
