"""Storage locations: path resolution, overlap checks and committed versions.

Paths are Hadoop URIs (``s3a://``, ``wasb://``, ``abfs://``, ``hdfs://``,
``file://``). A path without a scheme is resolved against a base location
instead of changing ``fs.defaultFS`` for the whole context. Every check
happens before anything is written.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def resolve(path: str, base: str | None) -> str:
    """``path`` unchanged if it has a scheme, else joined onto ``base``."""
    if urlparse(path).scheme:
        return path
    if not base:
        raise ValueError(f"path {path!r} has no scheme and no base location is set")
    return base.rstrip("/") + "/" + path.lstrip("/")


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path through its Hadoop file system."""
    p, fs = _fs(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def overlapping(a: str, b: str) -> bool:
    """True when two qualified paths are equal or one lies inside the other."""
    a, b = a.rstrip("/") + "/", b.rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)


def refuse_overlap(spark: SparkSession, source: str, destination: str) -> None:
    """Raise before writing when a destination equals, contains or lies inside the source."""
    src, dst = qualify(spark, source), qualify(spark, destination)
    if overlapping(src, dst):
        raise ValueError(f"destination {dst} overlaps source {src}; refusing to write")


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it is missing)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def committed(spark: SparkSession, folder: str) -> bool:
    """A Spark write to ``folder`` finished: its ``_SUCCESS`` marker exists."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


VERSION_PREFIX = "v="


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Greatest committed version number under ``root`` (folders ``v=<n>``)."""
    best = None
    for name in children(spark, root):
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            n = int(name[len(VERSION_PREFIX):])
            if (best is None or n > best) and committed(spark, f"{root}/{name}"):
                best = n
    return best


def next_version(spark: SparkSession, root: str) -> int:
    """A version number above all that exist under ``root``, unfinished ones included."""
    numbers = [int(name[len(VERSION_PREFIX):]) for name in children(spark, root)
               if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit()]
    return max(numbers, default=-1) + 1


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet, making its parent."""
    p, fs = _fs(spark, source)
    q, _ = _fs(spark, target)
    fs.mkdirs(q.getParent())
    if fs.exists(q) or not fs.rename(p, q):
        raise OSError(f"could not move {source} to {target}")


def mover(spark: SparkSession, root: str) -> Callable[[list[tuple[str, str]], str], None]:
    """A function that renames many things below ``root`` into new folders, with few calls for each."""
    path, (_, fs) = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, _fs(spark, root)

    def move_into(pairs: list[tuple[str, str]], folder: str) -> None:
        fs.mkdirs(path(folder))
        for source, target in pairs:
            if not fs.rename(path(source), path(target)):
                raise OSError(f"could not move {source} to {target}")

    return move_into


def create(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file; fails if the path exists."""
    p, fs = _fs(spark, path)
    fs.mkdirs(p.getParent())
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def claim(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file to ``target`` unless that exists; whether this caller got the name.

    The file system decides between callers, in one step where its renames are atomic.
    """
    jvm = spark.sparkContext._jvm
    p, fs = _fs(spark, source)
    q, _ = _fs(spark, target)
    fs.mkdirs(q.getParent())
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(p), fs.makeQualified(q), no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise
    return True


def version_folder(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{n}"
