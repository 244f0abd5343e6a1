"""File operations that Spark's readers and writers do not provide.

These use the session's Hadoop FileSystem, so they work on any storage Spark can write to.
"""

import uuid
from collections.abc import Callable
from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import url_encode


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._java("hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._here = self._fs.makeQualified(raw_path)
        self.path: str = self._here.toString()

    def names(self) -> list[str]:
        """List entry names, excluding marker and hidden files. Empty if the folder is missing."""
        if not self._fs.exists(self._here):
            return []
        paths = self._java("hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._here)
        )
        if len(paths) == 0:
            return []
        # Fetch all paths as one string, "{parent/a,parent/b}", because each JVM call is slow.
        listing = self._java("commons.lang3.ArrayUtils").toString(paths)
        names = f",{listing[1:-1]}".split(
            f",{paths[0].getParent().toString().rstrip('/')}/"
        )[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file without overwriting an existing one."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry. Raise ``FileExistsError`` if the target exists or the rename fails."""
        target = self._child(new_name)
        if self._fs.exists(target) or not self._fs.rename(
            self._child(old_name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def make_temporary(self, prefix: str) -> tuple[str, Callable[[], object]]:
        """Create a uniquely named subfolder and return its path and a cleanup callback.

        If not cleaned up earlier, the subfolder is deleted when the application exits.
        """
        temp_path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return temp_path.toString(), lambda: self._fs.delete(temp_path, True)

    def _java(self, class_name: str):
        return getattr(self._jvm, f"org.apache.{class_name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def write_partitioned(
    df: DataFrame, column: str, folder: Folder, file_format: str, **options: str
) -> dict[str, str]:
    """Write ``df`` to a new folder partitioned by ``column``; return subfolder names by value.

    There is no shuffle, so each task writes one file per partition value in its input.
    """
    encoded_df = df.withColumn(column, url_encode(column)).withColumnRenamed(
        column, "part"
    )
    encoded_df.write.partitionBy("part").format(file_format).options(**options).save(
        folder.path
    )
    return {
        unquote_plus(unquote(name.removeprefix("part="))): name
        for name in folder.names()
    }
