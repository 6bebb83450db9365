"""Atomic output directories on any Hadoop file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

Paths = str | Sequence[str]

_SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A fully qualified path on the Hadoop file system that Spark resolves for it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(self._path)
        self.path: str = self._path.toString()
        self._published_here = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether this path, as a glob pattern, matches any file or directory."""
        return bool(self._fs.globStatus(self._path))

    def matches_a_file(self) -> bool:
        """Return whether this path, as a glob pattern, matches at least one regular file."""
        return any(status.isFile() for status in self._fs.globStatus(self._path) or ())

    def is_complete(self) -> bool:
        """Return whether this directory contains a ``_SUCCESS`` marker."""
        return (self / _SUCCESS_MARKER).exists()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if this path exists, to avoid overwriting data."""
        if self.exists():
            raise FileExistsError(f"output folder {self.path} already exists")

    def move_to(self, target: "Folder") -> None:
        """Rename this directory to ``target``, which must not exist."""
        target.require_absent()
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(child._path)
        self._fs.deleteOnExit(child._path)
        return child

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a hidden staging path, then commit it by renaming it to this path on success.

        The target must not exist yet. It is not created if the job fails or is killed, so the job
        is safe to retry.
        """
        self.require_absent()
        parent, name = self.path.rsplit("/", 1)
        staging_dir = Folder(
            self.spark, f"{parent}/_{name.replace('=', '-')}.{uuid.uuid4().hex}"
        )
        try:
            yield staging_dir.path
            self._fs.createNewFile((staging_dir / _SUCCESS_MARKER)._path)
            staging_dir.move_to(self)
        except BaseException:
            self._fs.delete(staging_dir._path, True)
            raise
        self._published_here = True

    def withdraw(self, entry: str | None = None) -> None:
        """Delete the directory that this instance committed, or one of its entries by name.

        Raises ``PermissionError`` for any other path.
        """
        if not self._published_here or entry == ".." or "/" in (entry or ""):
            raise PermissionError(f"{self.path} was not written by this run")
        self._fs.delete((self / entry if entry else self)._path, True)
        self._published_here = bool(entry)


def to_path_list(paths: Paths) -> list[str]:
    """Normalize a single path or a sequence of paths to a list of strings."""
    is_sequence = isinstance(paths, Sequence) and not isinstance(paths, str)
    return [str(path) for path in (paths if is_sequence else [paths])]


def validate_paths(
    spark: SparkSession, *inputs: Paths, output: str | None = None
) -> None:
    """Fail fast if an input is missing or the output already exists."""
    input_paths = [path for paths in inputs for path in to_path_list(paths)]
    missing_paths = [
        path for path in input_paths if not Folder(spark, path).matches_anything()
    ]
    if missing_paths:
        raise FileNotFoundError(f"missing input: {', '.join(missing_paths)}")
    if output is not None:
        Folder(spark, output).require_absent()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically write ``df`` as Parquet to a new directory and read it back."""
    spark = df.sparkSession
    output_dir = Folder(spark, path)
    with output_dir.publishing() as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(output_dir.path)
