"""File utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# Magic bytes at the start and end of a complete Parquet file: PAR1, or PARE if the footer is encrypted.
PARQUET_MARKS = (b"PAR1", b"PARE")
SMALLEST_PARQUET = 12


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve(spark, path)
    return file_system.exists(target)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, target = _resolve(spark, path)
    return file_system.makeQualified(target).toString()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths directly inside ``folder``, or an empty list if it doesn't exist."""
    file_system, target = _resolve(spark, folder)
    if not file_system.exists(target):
        return []
    return sorted(
        f"{folder}/{status.getPath().getName()}"
        for status in file_system.listStatus(target)
    )


def count_children(spark: SparkSession, folder: str) -> int:
    file_system, target = _resolve(spark, folder)
    return len(file_system.listStatus(target))


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their names from the JVM."""
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> list[str]:
    """Return the input file URIs of ``df``, normalized to match ``_metadata.file_path``."""
    return [re.sub(r"^([\w+.-]+):///", r"\1:/", uri) for uri in df.inputFiles()]


def has_parquet_footer(spark: SparkSession, path: str) -> bool:
    """Return whether the file ends with the Parquet magic bytes. Read errors propagate to the caller."""
    file_system, target = _resolve(spark, path)
    length = file_system.getFileStatus(target).getLen()
    if length < SMALLEST_PARQUET:
        return False
    if file_system.getScheme() == "file":
        # Bypass checksum verification, which would raise on a truncated local file before the footer is checked.
        file_system = file_system.getRaw()
    with closing(file_system.open(target)) as stream:
        stream.seek(length - 4)
        return stream.readInt().to_bytes(4, signed=True) in PARQUET_MARKS


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, target = _resolve(spark, path)
    file_system.create(target).close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, target = _resolve(spark, path)
    with closing(file_system.open(target)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if ``path`` already exists."""
    staging_dir = ManagedFolder(spark, path.rpartition("/")[0], "draft")
    try:
        file_system, target = _resolve(spark, f"{staging_dir.path}/text")
        with closing(file_system.create(target)) as stream:
            stream.write(text.encode())
        move(spark, f"{staging_dir.path}/text", path)
    finally:
        staging_dir.discard()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if ``new_path`` already exists."""
    (file_system, source), (_, target) = _resolve(spark, path), _resolve(
        spark, new_path
    )
    if file_system.exists(target):
        raise FileExistsError(new_path)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        raise OSError(f"{path} could not be moved to {new_path}")


def move_with_rollback(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Apply ``moves`` in order, rolling back the completed ones if any move fails."""
    completed = []
    try:
        for path, new_path in moves:
            move(spark, path, new_path)
            completed.append((path, new_path))
    except Exception:
        for path, new_path in reversed(completed):
            move(spark, new_path, path)
        raise


def generate_unique_name(label: str) -> str:
    """Return ``label`` with a random suffix, for use as a folder or namespace name."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


class ManagedFolder:
    """A uniquely named folder created and owned by the current run. A run never deletes anything else."""

    SEAL = "_COMPLETE"

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{generate_unique_name(label)}"
        self._file_system, self._folder = _resolve(spark, self.path)
        self._file_system.mkdirs(self._folder)

    def seal(self) -> None:
        """Write a completion marker so that later runs know the folder was fully written."""
        self._file_system.create(self._folder.suffix(f"/{self.SEAL}")).close()

    def discard(self) -> None:
        # Delete the completion marker first, so that a partially deleted folder is never treated as complete.
        self._file_system.delete(self._folder.suffix(f"/{self.SEAL}"), False)
        self._file_system.delete(self._folder, True)

    def discard_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._folder)
