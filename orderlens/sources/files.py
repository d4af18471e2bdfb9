"""Basic file operations on any file system accessible to the Spark session."""

from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    """Append path segments to a folder's path or URI."""
    return "/".join((str(folder).rstrip("/"), *segments))


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(str(location)).getFileSystem(self._settings)

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        # Join the paths in the JVM with one Py4J call instead of making three calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        lines = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(line.rpartition("/")[2] for line in lines.splitlines())

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.exists(new_path) or not self._system.rename(
            self._path(path), self._path(new_path)
        ):
            raise OSError(f"Cannot rename {path} to {new_path}.")

    def create(self, path: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read(self, path: str, max_bytes: int = 2**31 - 1) -> bytes:
        """Read up to ``max_bytes`` into memory, decompressing if the extension matches a codec."""
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._settings).getCodec(self._path(path))
        raw_stream = self._system.open(self._path(path))
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(max_bytes))
