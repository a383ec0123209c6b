"""A log of numbered commits that any number of writers can add to.

Each commit is a small JSON file named by its number. A writer creates the file after the newest one it knows; of several
that try the same number, exactly one succeeds, and the others learn that they are late. This needs a file
system that creates a name once: local and network disks by hard links, HDFS and its like by a rename that never replaces. Plain
object stores offer neither; let a single writer publish there.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Content of the small JSON file at ``path``; None where there is none."""
    place, fs = _file_system(spark, path)
    if not fs.exists(place):
        return None
    stream = fs.open(place)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _write(fs, place, content: dict) -> None:
    stream = fs.create(place, False)
    try:
        stream.write(bytearray(json.dumps(content, indent=1).encode()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a new small JSON file; an existing one is an error."""
    place, fs = _file_system(spark, path)
    _write(fs, place, content)


def create_once(spark: SparkSession, path: str, content: dict) -> bool:
    """Create the file at ``path`` with all its content, or return False if another writer has."""
    draft = f"{os.path.dirname(path)}/.{uuid.uuid4().hex}"
    write_json(spark, draft, content)
    source, fs = _file_system(spark, draft)
    target, _ = _file_system(spark, path)
    if fs.getScheme() == "file":
        here, there = source.toUri().getPath(), target.toUri().getPath()
        try:
            os.link(here, there)
        except FileExistsError:
            return False
        finally:
            fs.delete(source, False)
        return True
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    never_replace = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target, never_replace)
    except Exception as exc:
        if "FileAlreadyExists" not in str(exc):
            raise
        fs.delete(source, False)
        return False
    return True


class CommitLog:
    """The commits in ``folder``, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:012d}.json"

    def newest(self) -> tuple[int, dict | None]:
        """Number and content of the last commit; 0 and None before the first."""
        place, fs = _file_system(self.spark, self.folder)
        if not fs.exists(place):
            return 0, None
        names = [status.getPath().getName() for status in fs.listStatus(place)]
        number = max((int(name[:12]) for name in names if name[:12].isdigit()), default=0)
        return number, read_json(self.spark, self._path(number)) if number else None

    def add(self, number: int, content: dict) -> bool:
        """Make ``content`` commit ``number``; False if that number is taken."""
        return create_once(self.spark, self._path(number), content)
