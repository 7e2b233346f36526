"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# The marker file for a completed write, and the option that controls whether Spark creates it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Location:
    """A path on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._handle, glob_filter)
        )

    def read_text(self) -> str:
        with closing(self._file_system.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file atomically."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        with closing(self._file_system.create(temp_file._handle)) as stream:
            stream.write(text.encode())
        temp_file.move_over(self)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def touch(self) -> None:
        """Create an empty file at this path if it does not exist."""
        self._file_system.createNewFile(self._handle)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._handle)

    def move_over(self, target: Location) -> None:
        """Atomically rename this file to ``target``, so that readers see either the old or the new content."""
        if target.exists():
            jvm = self.spark._jvm
            gateway = self.spark.sparkContext._gateway
            rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
            options = gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context_cls = getattr(jvm, "org.apache.hadoop.fs.FileContext")
            file_context = file_context_cls.getFileContext(
                self._file_system.getUri(), self._file_system.getConf()
            )
            file_context.rename(self._handle, target._handle, options)
        elif not self._file_system.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")


class TemporaryFolder(Location):
    """A uniquely named folder under ``parent``, deleted on release or when the application exits."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._file_system.deleteOnExit(self._handle)

    def release(self) -> None:
        self._file_system.delete(self._handle, True)
        self._file_system.cancelDeleteOnExit(self._handle)


def json_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a JSON Lines writer that keeps null fields."""
    return rows.write.format("json").option("ignoreNullFields", "false")


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for floating-point columns, where it rarely helps."""
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "true"
        for name, dtype in rows.dtypes
        if "double" not in dtype and "float" not in dtype
    }
    return (
        rows.write.format("parquet")
        .option("parquet.enable.dictionary", "false")
        .options(**dictionary_options)
    )
