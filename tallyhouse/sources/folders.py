"""Helpers for listing folders and reading and writing small text files on any file system Spark can access."""

import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _create_file(file_system, hadoop_path, text: str) -> None:
    if file_system.getUri().getScheme() == "file":
        # Without its native library, Hadoop would spawn a process for every file and folder to set its permissions.
        local_path = Path(file_system.makeQualified(hadoop_path).toUri().getPath())
        local_path.parent.mkdir(parents=True, exist_ok=True)
        local_path.write_bytes(text.encode())
        return
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that later jobs resolve it to the same location."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, creating parent folders as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    _create_file(file_system, temp_path, text)
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a file created by :func:`write_text_file`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def try_claim(spark: SparkSession, path: str, owner: str | None = None) -> bool:
    """Try to claim a path permanently for ``owner``, which must be unique. Exactly one concurrent caller succeeds.

    The claim is a folder because a rename can overwrite a file on some file systems, but never a non-empty folder.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    owner = owner or uuid.uuid4().hex
    _create_file(file_system, temp_path.suffix("/claimant"), owner)
    file_system.rename(temp_path, hadoop_path)
    return read_text_file(spark, f"{path}/claimant") == owner


def get_claim_owner(spark: SparkSession, path: str) -> str | None:
    """Return the owner of the claim on a path, or ``None`` if it is unclaimed."""
    owner_file = f"{path}/claimant"
    return read_text_file(spark, owner_file) if is_file(spark, owner_file) else None
