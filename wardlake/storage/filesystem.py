"""File system helpers used between Spark jobs, for any storage backend configured in Spark."""

import contextlib
import re
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including scheme, so it resolves the same on every node."""
    fs, path = _locate(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = _locate(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether an existing path is a file rather than a folder."""
    fs, path = _locate(spark, location)
    return fs.getFileStatus(path).isFile()


def get_modification_time_ms(spark: SparkSession, location: str) -> int:
    """Return a file's modification time in milliseconds since the epoch."""
    fs, path = _locate(spark, location)
    return fs.getFileStatus(path).getModificationTime()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return sorted, qualified paths matching a pattern. Intended for folders, not data files."""
    fs, path = _locate(spark, pattern)
    return [match.getPath().toString() for match in fs.globStatus(path) or []]


def escape_glob_paths(locations: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location) for location in locations]


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last `glob` match, if any, without fetching the others from the JVM."""
    fs, path = _locate(spark, pattern)
    matches = fs.globStatus(path)
    return matches[-1].getPath().toString() if matches else None


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _locate(spark, location)
    stream = fs.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically. Never overwrites an existing file."""
    fs, path = _locate(spark, location)
    _, temp_path = _locate(spark, f"{location}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a subfolder of `parent`. Only the subfolder is deleted on application exit."""
    location = f"{parent}/{uuid.uuid4().hex}"
    fs, path = _locate(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def remove_temporary_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder immediately if this application created it with `create_temporary_folder`."""
    fs, path = _locate(spark, location)
    if fs.cancelDeleteOnExit(path):
        fs.delete(path, True)


@contextlib.contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new subfolder of `parent`. Only the subfolder is deleted when the context exits."""
    location = create_temporary_folder(spark, parent)
    try:
        yield location
    finally:
        remove_temporary_folder(spark, location)
