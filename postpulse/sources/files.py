"""File system operations on Hadoop-compatible storage that Spark's readers and writers do not expose."""

import posixpath
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on Hadoop-compatible storage, accessed through a SparkSession."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, child))

    @property
    def name(self) -> str:
        return posixpath.basename(self.path.rstrip("/"))

    @property
    def value(self) -> str:
        """The partition value from a `key=value` folder name."""
        return self.name.partition("=")[2]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, posixpath.dirname(self.path.rstrip("/")))

    @property
    def pattern(self) -> str:
        """The path with glob metacharacters escaped so that it matches literally."""
        return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self.path.rstrip("/"))

    def hadoop(self):
        """Return the Hadoop `FileSystem` and `Path` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self.hadoop()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def glob(self, pattern: str) -> list["Location"]:
        """Return the locations under this one that match `pattern`, sorted by path."""
        fs, path = Location(self.spark, f"{self.pattern}/{pattern}").hadoop()
        file_statuses = fs.globStatus(path) or []
        paths = sorted(
            file_statuses[index].getPath().toString()
            for index in range(len(file_statuses))
        )
        return [Location(self.spark, match) for match in paths]

    def make_folder(self) -> "Location":
        """Create this folder and its parents if they do not exist."""
        fs, path = self.hadoop()
        if not fs.mkdirs(path):
            raise OSError(f"cannot create {self.path}")
        return self

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        fs, path = self.hadoop()
        fs.createNewFile(path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, raising OSError if the target exists or the rename fails."""
        fs, path = self.hadoop()
        target.parent.make_folder()
        if target.exists() or not fs.rename(path, target.hadoop()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")
