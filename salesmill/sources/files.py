"""File system helpers: directory operations via Spark's Hadoop client, and per-file access in tasks via Arrow."""

import re
import uuid
import warnings
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._system = None

    def __truediv__(self, name: str) -> "Folder":
        child = Folder(self.spark, f"{self.path}/{name}")
        child._system = self._system
        return child

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def encoded_uri(self) -> str:
        """Return :meth:`uri` percent-encoded, matching how Spark reports input file paths."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toString()

    def holds_any(self, encoded_uris: Iterable[str]) -> bool:
        """Return whether any of the given files is under this directory."""
        base = urlsplit(f"{self.encoded_uri()}/")
        return any(
            uri.netloc == base.netloc and uri.path.startswith(base.path)
            for uri in map(urlsplit, encoded_uris)
        )

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> "Folder":
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def subfolders(self, prefix: str = "") -> list["Folder"]:
        """List the immediate subdirectories whose names start with ``prefix``, sorted by name."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in fs.listStatus(path)
            if status.isDirectory()
        )
        return [self / name for name in sorted(names) if name.startswith(prefix)]

    def files(self, suffix: str) -> list[str]:
        """Recursively list the encoded URIs of non-empty files ending in ``suffix``, including hidden files."""
        fs, path = self._resolve()
        file_paths = (
            status.getPath()
            for status in fs.listStatus(path)
            if status.isFile() and status.getLen()
        )
        uris = [
            file.toUri().toString()
            for file in file_paths
            if file.getName().endswith(suffix)
        ]
        return uris + [
            uri for folder in self.subfolders() for uri in folder.files(suffix)
        ]

    def mark(self, marker: str) -> None:
        """Write an empty marker file to record that a step is complete."""
        fs, path = (self / marker)._resolve()
        fs.create(path, True).close()

    def is_marked(self, marker: str) -> bool:
        return (self / marker).exists()

    def move_into(self, target: "Folder") -> None:
        """Move all non-hidden files to the same relative paths under ``target``, preserving its other files.

        The move runs on the executors and is resumable: a retried task or a repeated call moves the remaining files.
        If the executors can't access the file system, it falls back to moving the files sequentially on the driver.
        """
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        files = reader.load(escape_glob_path(self.encoded_uri())).select(
            "_metadata.file_path"
        )
        move = partial(
            _move_files, source=self.encoded_uri(), target=target.create().encoded_uri()
        )
        if failures := files.mapInArrow(move, "reason string").collect():
            warnings.warn(
                f"tasks can't reach {self.path}, so the driver moves its files: {failures[0].reason}"
            )
            fs, source = self._resolve()
            _move_children(fs, source, target._resolve()[1])

    def rename(self, target: "Folder") -> None:
        fs, source = self._resolve()
        _rename(fs, source, target._resolve()[1])

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        if self._system is None:
            self._system = path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            )
        return self._system, path


class OwnedFolder(Folder):
    """A directory created by the current run. Only these directories can be deleted.

    The name gets a random suffix unless ``exact`` is set, in which case the directory must not already exist.
    """

    def __init__(self, parent: Folder, name: str, exact: bool = False):
        super().__init__(
            parent.spark,
            (parent / (name if exact else f"{name}-{uuid.uuid4().hex}")).path,
        )
        if exact and self.exists():
            raise FileExistsError(self.path)
        self.create()

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)


def escape_glob_path(uri: str) -> str:
    """Decode a URI and escape its glob characters so that Spark reads the path literally."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", unquote(uri))


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve an encoded URI from Spark to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@"))


def open_file(uri: str) -> pa.NativeFile:
    fs, path = locate(uri)
    return fs.open_input_file(path)


def _move_files(
    batches: Iterator[pa.RecordBatch], source: str, target: str
) -> Iterator[pa.RecordBatch]:
    """Move each listed file and its checksum file, if any. Yield a row only if ``source`` is inaccessible."""
    uris = [uri for batch in batches for uri in batch.column(0).to_pylist()]
    try:
        (fs, source_path), (_, target_path) = locate(source), locate(target)
        fs.get_file_info(source_path)
    except (pa.ArrowException, OSError) as error:
        yield pa.record_batch({"reason": [str(error)]})
        return
    for uri in uris:
        subdir, _, name = unquote(
            urlsplit(uri).path.removeprefix(urlsplit(source).path)
        ).rpartition("/")
        fs.create_dir(target_path + subdir)
        for file in fs.get_file_info(
            [
                f"{source_path}{subdir}/{base_name}"
                for base_name in (f".{name}.crc", name)
            ]
        ):
            if file.is_file:
                fs.move(file.path, f"{target_path}{subdir}/{file.base_name}")


def _move_children(fs, source, target) -> None:
    for status in fs.listStatus(source):
        child = status.getPath()
        name = child.getName()
        if name.startswith(("_", ".")):
            continue
        destination = target.suffix(f"/{name}")
        if not fs.exists(destination):
            _rename(fs, child, destination)
        elif status.isDirectory():
            _move_children(fs, child, destination)


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not move {source.toString()} to {target.toString()}")
