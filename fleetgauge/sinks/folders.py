"""Directory utilities and atomic publishing for Hadoop file systems.

Publishing requires atomic directory renames, as provided by HDFS, local disks and cloud storage
with a hierarchical namespace.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from os import PathLike

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

from fleetgauge.session import get_checkpoint_dir

log = logging.getLogger(__name__)


def fingerprint_args(*args: object) -> str:
    """Return a short, stable hash of a job's arguments, used to identify its output after a restart."""
    return hashlib.sha256(repr(args).encode()).hexdigest()[:20]


class Folder:
    """A file system path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not path or not str(path).strip():
            raise ValueError("a path must not be empty")
        self.spark = spark
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def sibling(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rpartition('/')[0]}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def required(self) -> "Folder":
        """Return this folder, raising if it is missing so a mistyped path isn't treated as empty input."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        return self

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size_and_time(self) -> tuple[int, int]:
        """Return the size in bytes and the modification time of the file at this path."""
        status = self._files.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        shorter, longer = sorted((f"{self.path}/", f"{other.path}/"), key=len)
        return longer.startswith(shorter)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the directory is missing."""
        if not self._files.isDirectory(self._path):
            return []
        # Hadoop's glob expansion fails on names containing a colon.
        statuses = self._files.listStatus(
            self._path, self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        )
        if not statuses:
            return []
        # Fetch all paths as one "{path,path}" string; a JVM call per path takes seconds with many batches.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        scheme = self.path.partition("/")[0]
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split(f",{scheme}/")
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._files.createNewFile(self._path.suffix(f"/{name}"))

    def move_to(self, target: "Folder") -> None:
        """Rename the directory; the target must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a unique sibling staging path hidden from Spark readers, and delete it on exit."""
        staging_dir = self.sibling(f"_staging-{uuid.uuid4().hex}")
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._path, True)

    def temporary_child(self) -> "Folder":
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self.child(f"scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir._path)
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, deleted when the application exits."""
    return f"{Folder(spark, get_checkpoint_dir(spark)).temporary_child().path}/{name}"


def require_disjoint_paths(spark: SparkSession, **paths: object) -> None:
    """Raise ValueError if any of a job's source and target paths overlap. Non-path arguments are ignored."""
    folders: dict[str, Folder] = {}
    for arg_name, path in paths.items():
        if isinstance(path, str | PathLike):
            folder = Folder(spark, path)
            for other_arg_name, other in folders.items():
                if folder.overlaps(other):
                    raise ValueError(
                        f"{other_arg_name} and {arg_name} must be separate folders: {folder.path}"
                    )
            folders[arg_name] = folder


def publish_atomically(
    target: Folder, write: Callable[[str], None], label: str, overwrite: bool = False
) -> None:
    """Call ``write`` on a staging directory, then rename that directory to ``target``.

    Without ``overwrite``, a target already published under the same ``label`` is left unchanged,
    making restarts idempotent, and any other existing data raises FileExistsError. With ``overwrite``,
    existing data is moved to a sibling backup path prefixed with ``_replaced``.
    """
    commit_marker = f"_published-{label}"
    if not overwrite:
        if target.child(commit_marker).exists():
            log.warning("%s is complete already and stays as it is", target.path)
            return
        if target.is_file() or target.names():
            raise FileExistsError(
                f"{target.path} holds other data; ask to overwrite it"
            )
    with target.staging() as staging_dir:
        write(staging_dir.path)
        staging_dir.mark(commit_marker)
        if target.exists():
            backup = target.sibling(f"_replaced-{uuid.uuid4().hex}")
            target.move_to(backup)
            log.info(
                "the earlier content of %s is kept in %s", target.path, backup.path
            )
        staging_dir.move_to(target)
