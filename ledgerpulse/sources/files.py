"""Small-file utilities for the cluster's shared file system (HDFS, object stores, local disk)."""

import json
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of every file in `paths`, recursively."""
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38, 0)")
    return str(files_df.agg(F.sum(digest)).first()[0])


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of immediate subdirectories, or an empty list if `folder` is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    names = (status.getPath().getName() for status in statuses if status.isDirectory())
    return [f"{folder}/{name}" for name in sorted(names)]


def list_hidden_folders(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list hidden directories, which Spark readers skip unless given explicitly."""
    fs, pattern = _resolve_hadoop_path(spark, folder)
    hidden_paths = []
    while fs.globStatus(pattern):
        statuses = fs.globStatus(pattern.suffix("/[_.]*"))
        hidden_paths += [
            status.getPath().toString() for status in statuses if status.isDirectory()
        ]
        pattern = pattern.suffix("/*")
    return hidden_paths


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move_files(
    spark: SparkSession, source_dir: str, prefix: str, target_dir: str
) -> None:
    """Move files whose names start with `prefix` from `source_dir` to `target_dir`."""
    fs, source_path = _resolve_hadoop_path(spark, source_dir)
    _, target_path = _resolve_hadoop_path(spark, target_dir)
    for status in fs.listStatus(source_path):
        if (name := status.getPath().getName()).startswith(prefix):
            fs.mkdirs(target_path)
            if not fs.rename(status.getPath(), target_path.suffix(f"/{name}")):
                raise OSError(
                    f"could not move {name} from {source_dir} to {target_dir}"
                )


def is_missing_or_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory is missing or has only hidden entries that readers skip."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return all(status.getPath().getName()[0] in "_." for status in statuses)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has appended to a journal since it was last read."""


class Journal:
    """An append-only log stored as a directory of numbered, immutable JSON entries.

    Each entry is written to a temporary file and then renamed, so readers never see a partial
    write. The journal is read once, when it is opened, and assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._folder = _resolve_hadoop_path(spark, path)
        self.number = self._last_number()
        self.latest: dict = self.read(self.number) if self.number else {}

    def add(self, entry: dict) -> None:
        """Append `entry` to the journal."""
        temp_path = self._folder.suffix(f"/draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(entry, indent=1).encode())
        finally:
            stream.close()
        target_path = self._entry(self.number + 1)
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(
                f"{target_path.toString()} was written by another job"
            )
        self.number += 1
        self.latest = entry

    def read(self, number: int) -> dict:
        """Read the entry with the given 1-based sequence number."""
        stream = self._system.open(self._entry(number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _entry(self, number: int):
        return self._folder.suffix(f"/{number:010d}.json")

    def _last_number(self) -> int:
        """Find the last entry number by binary search; numbers have no gaps, so no listing is needed."""
        low, high = 0, 1
        while self._system.exists(self._entry(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._system.exists(self._entry(mid)):
                low = mid
            else:
                high = mid
        return low
