"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any file system configured for the session: HDFS, an object store or a mount."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def last_child(self) -> str | None:
        """Return the lexicographically last name in this directory, or None if empty or missing."""
        children = self._fs.listStatus(self._path) if self.exists() else ()
        if len(children) == 0:
            return None
        # Sort in the JVM to avoid a Py4J round trip per entry.
        java = self._spark._jvm.java
        entries = self._spark.sparkContext._gateway.new_array(
            java.lang.Object, len(children)
        )
        java.lang.System.arraycopy(children, 0, entries, 0, len(children))
        java.util.Arrays.sort(entries)
        return entries[-1].getPath().getName()

    def names_like(self, pattern: str) -> list[str]:
        """List the names in this directory that match a glob pattern."""
        matches = self._fs.globStatus(self._new_path(self._path, pattern)) or ()
        return [matches[index].getPath().getName() for index in range(len(matches))]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file. An existing file is never overwritten."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: str) -> None:
        destination = self._new_path(target)
        self._fs.mkdirs(destination.getParent())
        self._fs.rename(self._path, destination)

    def create_for_this_run(self) -> None:
        """Create a temporary directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Immediately delete a directory created by `create_for_this_run`. No-op for other paths."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)
