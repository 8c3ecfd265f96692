"""File-system calls through Hadoop's FileSystem API, so that the same code works
for local folders, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, without a slash at the end."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one visible data file at any
    depth (names starting with ``_`` or ``.`` are metadata)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[tuple[str, int]]:
    """(path, size) of the visible files under a folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, recursive)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append((st.getPath().toString(), int(st.getLen())))
    return out


def delete(spark: SparkSession, path: str, recursive: bool = True) -> bool:
    """Delete a path. Callers only pass paths their own run created."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, recursive))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, spark._jvm.org.apache.hadoop.fs.Path(dst)))


def copy_file(spark: SparkSession, path: str, folder: str) -> None:
    """Copy a file into a folder, where readers see it only once it is whole."""
    fs, src = _fs(spark, path)
    jvm, name = spark._jvm.org.apache.hadoop, src.getName()
    whole, part = jvm.fs.Path(folder, name), jvm.fs.Path(folder, f".{name}.part")
    jvm.fs.FileUtil.copy(fs, src, fs, part, False, True, spark._jsc.hadoopConfiguration())
    if not fs.rename(part, whole):
        raise RuntimeError(f"could not copy {path} into {folder}")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def relative_files(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """(path relative to ``root``, size) of the visible files under ``root``."""
    fs_, p = _fs(spark, root)
    if not fs_.exists(p):
        return []
    prefix = fs_.makeQualified(p).toString().rstrip("/") + "/"
    out = []
    it = fs_.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        full = st.getPath().toString()
        rel = full[len(prefix):] if full.startswith(prefix) else full
        if not any(part.startswith(("_", ".")) for part in rel.split("/")):
            out.append((rel, int(st.getLen())))
    return out


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file that is not blank, also of a compressed file."""
    fs_, p = _fs(spark, path)
    io, hadoop = spark._jvm.java.io, spark._jvm.org.apache.hadoop
    stream = fs_.open(p)
    try:
        codec = hadoop.io.compress.CompressionCodecFactory(spark._jsc.hadoopConfiguration()).getCodec(p)
        content = stream if codec is None else codec.createInputStream(stream)
        reader = io.BufferedReader(io.InputStreamReader(content, "UTF-8"))
        line = reader.readLine()
        while line is not None and not line.strip():
            line = reader.readLine()
        return line
    finally:
        stream.close()
