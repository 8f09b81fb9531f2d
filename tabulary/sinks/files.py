"""Write binary columns as individual files from the executors.

Spark can read binary files but not write them, so each task opens the shared file system directly.
"""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tabulary.runtime import pickle_module_by_value
from tabulary.storage import Storage

_WRITE_RESULT_SCHEMA = pa.schema(
    [
        ("office_id", pa.int64()),
        ("target", pa.string()),
        ("digest", pa.string()),
        ("error", pa.string()),
    ]
)


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each ``content`` to ``<root>/<office_id>/<target>`` when the result is evaluated.

    Returns one row per file, with its ``digest`` and an ``error`` if the write failed. Writes are
    atomic and skip files that already have the same content, so task retries are idempotent.
    """
    pickle_module_by_value(__name__)
    uri = Storage(files.sparkSession, root).uri(root)
    payload = files.select("office_id", "target", "digest", "content")
    return payload.mapInArrow(
        partial(_write_batches, uri), from_arrow_schema(_WRITE_RESULT_SCHEMA)
    )


def _write_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        errors = []
        for office_id, target, content in zip(
            batch["office_id"], batch["target"], batch["content"]
        ):
            try:
                _write_file(
                    filesystem, f"{root}/{office_id}", target.as_py(), content.as_py()
                )
                errors.append(None)
            except (OSError, ValueError) as error:
                errors.append(str(error))
        yield pa.record_batch([*batch.columns[:3], errors], schema=_WRITE_RESULT_SCHEMA)


def _write_file(
    filesystem: fs.FileSystem, folder: str, target: str, content: bytes
) -> None:
    if ".." in target.split("/") or posixpath.basename(target) in ("", "."):
        raise ValueError(f"{target!r} does not name a file inside the mirror")
    path = posixpath.normpath(f"{folder}/{target}")
    if filesystem.get_file_info(path).size == len(content):
        with filesystem.open_input_stream(path, compression=None) as existing:
            if existing.read() == content:
                return
    parent = posixpath.dirname(path)
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)
