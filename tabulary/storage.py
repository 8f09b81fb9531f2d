"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop client, so any path that Spark can write to is supported.
"""

import os
import shutil
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from itertools import accumulate

from pyspark.sql import SparkSession

# Uniquely named folders created by this process. Nothing outside them is ever deleted.
_own_folders: set[str] = set()

_CLAIM_FILE = "entry"


class Storage:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._path(path))

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._files.listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def uri(self, path: str) -> str:
        """Return the path as an absolute URI that Arrow's file systems can open on any machine."""
        uri = self._files.makeQualified(self._path(path)).toUri().toASCIIString()
        return uri.replace("s3a://", "s3://", 1)

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._files.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, creating its parent folder. Fail if it exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._files.mkdirs(self._path(target).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def swap(self, source: str, target: str, backup: str) -> None:
        """Move ``target`` to ``backup``, then ``source`` to ``target``, rolling back on failure.

        Each move is skipped if there is nothing to move.
        """
        target_exists = self.exists(target)
        if target_exists:
            self.move(target, backup)
        try:
            if self.exists(source):
                self.move(source, target)
        except Exception:
            if target_exists:
                self.move(backup, target)
            raise

    def claim(self, folder: str, text: str | None = None) -> bool:
        """Atomically create a folder with optional ``text``. Return False if already claimed."""
        if self.exists(folder):
            return False
        with self.passing_folder(folder.rpartition("/")[0], "_claim") as staging_dir:
            token = staging_dir.rpartition("/")[2] + "-won"
            self.make_folder(f"{staging_dir}/{token}")
            if text is not None:
                stream = self._files.create(self._path(f"{staging_dir}/{_CLAIM_FILE}"))
                stream.write(text.encode())
                stream.close()
            with suppress(FileExistsError):
                self.move(staging_dir, folder)
        # Renaming onto an existing folder nests the source inside it, so the token is only at the
        # top level if this writer won the race.
        return self.exists(f"{folder}/{token}")

    def claimed_text(self, folder: str) -> str:
        """Return the text written when the folder was claimed."""
        with closing(self._files.open(self._path(f"{folder}/{_CLAIM_FILE}"))) as stream:
            return stream.readAllBytes().decode()

    def link(self, source: str, target: str) -> bool:
        """Hard-link a file, or a folder's files, into ``target``. Return False if unsupported."""
        if self._files.getUri().getScheme() != "file":
            return False
        src, dst = (
            self._files.pathToFile(self._path(path)).getPath()
            for path in (source, target)
        )
        try:
            if os.path.isfile(src):
                os.makedirs(dst, exist_ok=True)
                os.link(src, os.path.join(dst, os.path.basename(src)))
            else:
                shutil.copytree(src, dst, copy_function=os.link, dirs_exist_ok=True)
        except OSError:
            if os.listdir(dst):
                raise
            return False
        return True

    def fresh_name(self, prefix: str, is_owned: bool = True) -> str:
        """Return a unique folder name. ``is_owned`` means this run creates all of its contents."""
        folder = prefix + uuid.uuid4().hex
        if is_owned:
            _own_folders.add(folder)
        return folder

    def is_own(self, path: str) -> bool:
        """Return whether this run created the folder or one of its ancestors."""
        parts = path.split("/")
        return ".." not in parts and not _own_folders.isdisjoint(
            accumulate(parts, "{}/{}".format)
        )

    def remove_if_own(self, path: str) -> bool:
        """Delete a folder if this run owns it, and return whether it was owned."""
        if is_owned := self.is_own(path):
            self._files.delete(self._path(path), True)
        return is_owned

    def new_scratch_folder(self, parent: str) -> str:
        """Create a unique scratch folder. Only that folder is deleted on application exit."""
        folder = f"{parent}/tabulary-scratch-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._files.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def passing_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique temporary folder, and delete it on exit unless it was moved."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)
