"""File system operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any path that Spark can read.
"""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory on any file system available to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path = path

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._files.makeQualified(self._path).getName()

    def sibling(self, name: str) -> "Location":
        """Return the location of ``name`` in the same parent directory."""
        parent = self._files.makeQualified(self._path).getParent()
        return Location(self._spark, parent.toString()) / name

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.is_folder():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def matches_anything(self) -> bool:
        """Treat this path as a glob and return whether any entry matches."""
        return len(self._files.globStatus(self._path) or ()) > 0

    def matching_files(self) -> list[str]:
        """Treat this path as a glob and return the absolute paths of matching files."""
        entries = self._files.globStatus(self._path) or ()
        return [
            entry.getPath().toUri().getPath() for entry in entries if entry.isFile()
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist, creating parent directories as needed."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write UTF-8 text to a new file, failing if it already exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete recursively. Use only on paths that the current job named and created."""
        self._files.delete(self._path, True)


def literal_path(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def build_recursive_glob(spark: SparkSession, directory: str) -> str:
    """Build a glob that lets a recursive reader find files in all subdirectories.

    Spark's listing skips directories named ``_*`` or ``.*`` unless they are matched explicitly.
    """
    root = literal_path(directory.rstrip("/"))
    hidden_globs = _build_hidden_globs(spark, directory)
    return f"{root}{{,{hidden_globs}}}" if hidden_globs else root


def list_hidden_files(spark: SparkSession, directory: str, suffix: str) -> list[str]:
    """List the relative paths of files named ``_*`` or ``.*``, which Spark never reads."""
    hidden_globs = _build_hidden_globs(spark, directory)
    if not hidden_globs:
        return []
    pattern = Location(
        spark, f"{literal_path(directory.rstrip('/'))}{{{hidden_globs}}}{suffix}"
    )
    root = Location(spark, directory).absolute_path()
    return [posixpath.relpath(path, root) for path in pattern.matching_files()]


def list_input_uris(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file, including zero-byte files that produce no rows.

    The result is built from Spark's file listing in the JVM, without passing through Python.
    """
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def _build_hidden_globs(spark: SparkSession, directory: str) -> str:
    """Build comma-separated globs that match hidden entries at each depth of a directory tree."""
    root = literal_path(directory.rstrip("/"))
    depth_prefix = ""
    hidden_globs = []
    while Location(spark, f"{root}{depth_prefix}/*").matches_anything():
        hidden_globs.append(f"{depth_prefix}/[_.]*")
        depth_prefix += "/*"
    return ",".join(hidden_globs)
