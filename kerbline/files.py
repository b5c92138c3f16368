"""Directory operations for table storage on any file system that Spark supports."""

import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, hadoop_path = self.resolve()
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        fs, hadoop_path = self.resolve()
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def has_files(self) -> bool:
        """Return whether the directory contains any non-hidden entries."""
        return bool(self.names())

    def names(self, pattern: str = "[^._]*") -> list[str]:
        """List entry names matching a glob pattern, by default all non-hidden entries."""
        fs, glob_path = (self / pattern).resolve()
        if not (statuses := fs.globStatus(glob_path)):
            return []
        # Fetch all paths as one string, "{dir/a,dir/b}", to avoid several Py4J calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        fs, hadoop_path = self.resolve()
        summary = fs.getContentSummary(hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def make(self) -> "Folder":
        """Create the directory and its parents if they do not exist."""
        fs, hadoop_path = self.resolve()
        fs.mkdirs(hadoop_path)
        return self

    def make_temporary(self, prefix: str) -> "Folder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").make()
        fs, hadoop_path = temp_dir.resolve()
        fs.deleteOnExit(hadoop_path)
        return temp_dir

    def numbered(self, partition_key: str) -> list[int]:
        """Return the integer values of ``<partition_key>=<value>`` subdirectories, ascending."""
        return sorted(
            int(name.partition("=")[2]) for name in self.names(f"{partition_key}=*")
        )

    def staging(self) -> "Folder":
        """Return a unique staging path for uncommitted output, hidden from readers."""
        return self / f"_staged-{uuid.uuid4().hex}"

    def move_to(self, target: "Folder") -> None:
        """Move this directory with a single rename. The target must not exist."""
        fs, hadoop_path = self.resolve()
        if target.exists() or not fs.rename(hadoop_path, target.resolve()[1]):
            raise FileExistsError(
                f"Cannot publish {target.path}; is another writer running?"
            )

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this directory."""
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(
                self.spark.sparkContext._jsc.hadoopConfiguration()
            ),
            hadoop_path,
        )

    def _java(self, name: str) -> JavaClass:
        return JavaClass(name, self.spark.sparkContext._gateway._gateway_client)
