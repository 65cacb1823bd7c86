"""Metadata files and directory checks for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_OWNER_MARKER = "_HUDDLE"
_RUNS_DIR = "_runs"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a directory's fully qualified path, including the scheme and a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Commit the staging directory ``draft`` to its final path with a single rename."""
    fs, target_path = _get_fs_and_path(spark, path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, draft)[1], target_path
    ):
        raise OSError(f"could not publish {path}; is another writer at work?")


def get_path_version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a table's file is rewritten, or files are added or removed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{qualify_path(spark, path)}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise ``ValueError`` if the input or output path is empty, or if one equals or contains the other."""
    if not source or not output:
        raise ValueError("both an input and an output path are needed")
    shorter, longer = sorted(
        (qualify_path(spark, path) for path in (source, output)), key=len
    )
    if longer.startswith(shorter):
        raise ValueError(f"the input {source} and the output {output} overlap")


def require_safe_to_overwrite(
    spark: SparkSession, output: str, parts: Iterable[str]
) -> None:
    """Raise ``ValueError`` if ``output`` has any of ``parts`` but no owner marker, to protect unrelated data."""
    if exists(spark, f"{output}/{_OWNER_MARKER}"):
        return
    existing = [part for part in parts if exists(spark, f"{output}/{part}")]
    if existing:
        raise ValueError(
            f"{output} holds {', '.join(existing)}, which no earlier run wrote; choose another output"
        )


def mark_job_output(spark: SparkSession, output: str, parts: Iterable[str]) -> None:
    """Mark a directory as the output of a job that overwrites the ``parts`` subdirectories on every run."""
    require_safe_to_overwrite(spark, output, parts)
    fs, marker_path = _get_fs_and_path(spark, f"{output}/{_OWNER_MARKER}")
    fs.createNewFile(marker_path)


@contextmanager
def replacing(spark: SparkSession, output: str, parts: Iterable[str]) -> Iterator[None]:
    """Call ``mark_job_output`` and record the run as unfinished until the ``with`` block completes successfully."""
    mark_job_output(spark, output, parts)
    journal = Journal(spark, f"{output}/{_RUNS_DIR}")
    journal.append({"finished": False})
    yield
    journal.append({"finished": True})


def is_unfinished(spark: SparkSession, output: str) -> bool:
    """Return whether an overwrite is in progress or was interrupted, in which case the output may be inconsistent."""
    return Journal(spark, f"{output}/{_RUNS_DIR}").last() == {"finished": False}


class Journal:
    """A single-writer, append-only log stored as sequentially numbered JSON files in a directory.

    Each entry is written to a temporary file and then renamed, so a crash never exposes a partial entry to readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._folder = _get_fs_and_path(spark, path)
        self._known = self._count_from(0)

    def append(self, entry: dict) -> None:
        """Append an entry after the last one read or written. Raise ``OSError`` on a concurrent write conflict."""
        temp_path = self._folder.suffix(f"/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        target_path = self._entry(self._known)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise OSError(
                f"could not add an entry to {self._folder}; is another writer at work?"
            )
        self._known += 1

    def last(self) -> dict | None:
        """Return the latest entry, or ``None`` if the journal is empty."""
        self._known = self._count_from(self._known)
        if not self._known:
            return None
        stream = self._files.open(self._entry(self._known - 1))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _count_from(self, count: int) -> int:
        """Count entries by galloping search from ``count``. Numbering has no gaps, so no file listing is needed."""
        stride = 1
        while stride:
            if self._files.exists(self._entry(count + stride - 1)):
                count += stride
                stride *= 2
            else:
                stride //= 2
        return count

    def _entry(self, index: int):
        return self._folder.suffix(f"/{index:08d}.json")
