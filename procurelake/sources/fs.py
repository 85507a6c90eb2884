"""Small file-system operations through Hadoop's FileSystem API.

Spark writes a folder of part files; landing files need exact names, so
the writers stage a folder and move the part file into place. Going
through Hadoop's FileSystem keeps this working on HDFS and object stores.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def qualify(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, creating the parent folder first."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def rename_all(spark: SparkSession, moves: list[tuple[str, str]], threads: int = 16) -> None:
    """Move many files; the moves run concurrently (on object stores a move is a copy)."""
    if not moves:
        return
    fs, _ = _fs(spark, moves[0][1])
    path = spark._jvm.org.apache.hadoop.fs.Path
    for parent in {dst.rsplit("/", 1)[0] for _, dst in moves}:
        fs.mkdirs(path(parent))

    def move(m: tuple[str, str]) -> None:
        if not fs.rename(path(m[0]), path(m[1])):
            raise OSError(f"could not move {m[0]} to {m[1]}")

    with ThreadPoolExecutor(max_workers=min(threads, len(moves))) as pool:
        list(pool.map(move, moves))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[tuple[str, int]]:
    """(path, size) of the data files directly inside ``folder``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append((st.getPath().toString(), int(st.getLen())))
    return out


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory()]


def files_by_folder(spark: SparkSession, root: str, suffix: str) -> dict[str, list[str]]:
    """The data files of each folder directly inside ``root``, from one listing."""
    fs, p = _fs(spark, f"{root}/*/[!_.]*{suffix}")
    out = {}
    for st in fs.globStatus(p) or []:
        file = st.getPath().toString()
        out.setdefault(file.rsplit("/", 1)[0], []).append(file)
    return out


def newest_file(spark: SparkSession, folder: str, suffix: str = "") -> str | None:
    """The most recently modified data file anywhere below ``folder``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return None
    best, best_t = None, -1
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")) or not name.endswith(suffix):
            continue
        if st.getModificationTime() > best_t:
            best, best_t = st.getPath().toString(), st.getModificationTime()
    return best
