"""Write and verify files as sequences of blocks, each with an offset, a length and a checksum.

A file's blocks are rendered and verified in parallel. Only concatenation runs as a single task per
file, which streams one block at a time and commits the result with a single rename.
"""

import hashlib
import posixpath
import shutil
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, expr, greatest, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from tabulary.runtime import (
    pickle_module_by_value,
    repartition_across_cores,
    repartition_by_size,
)
from tabulary.storage import Storage

# Files are partitioned into ranges of STRETCH_LINES line numbers. Ranges are widened when line
# numbers are so sparse that a file would have more than MOST_STRETCHES ranges.
STRETCH_LINES = 1 << 16
MOST_STRETCHES = 1 << 16

# A block of the file at ``path``, stored at ``offset`` in ``holder`` (a staging or final file).
_BLOCK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("path", "holder", "checksum", "error"), pa.string()),
        **dict.fromkeys(
            ("offset", "length", "rows", "last_line", "digest"), pa.int64()
        ),
    }
)


def line_range_width() -> Column:
    """Return an aggregate for a file's line range ``width``, or null if one range is enough."""
    range_count = approx_count_distinct(expr(f"line_no DIV {STRETCH_LINES}"), rsd=0.2)
    sparse_width = expr(
        f"max(line_no) DIV {MOST_STRETCHES} - min(line_no) DIV {MOST_STRETCHES}"
    )
    width = greatest(
        when(range_count > MOST_STRETCHES, sparse_width), lit(STRETCH_LINES)
    )
    return when(F.count("line_no") > STRETCH_LINES, width).alias("width")


class BlockFiles:
    """Block-level operations on the files under ``folder``, addressed by relative path."""

    def __init__(self, storage: Storage, folder: str):
        pickle_module_by_value(__name__)
        self._uri = storage.uri(folder)

    def render(self, lines: DataFrame, count: int, staging: str) -> DataFrame:
        """Write about ``count`` records to part files in ``staging`` and return block metadata.

        Records are sorted by ``line_no`` within each ``path``, nulls first. A block's ``rows``
        counts its records with a line number, and its ``digest`` is the XOR of its record digests.
        Each block stays within one line range of its file's ``width``. Unlike sampled range
        partitioning, this needs no extra pass over the data.
        """
        bucketed = lines.selectExpr(
            "path",
            "line_no DIV width AS stretch",
            "line_no",
            "digest",
            "binary(record) AS record",
        )
        partitioned = repartition_by_size(bucketed, count, "path", "stretch")
        records = partitioned.sortWithinPartitions("path", "line_no")
        return records.mapInArrow(
            partial(_render_blocks, self._uri, staging),
            from_arrow_schema(_BLOCK_SCHEMA),
        )

    def join(self, blocks: DataFrame, staging: str) -> DataFrame:
        """Concatenate the blocks of each ``path`` into that file and return their updated metadata.

        Files whose content already matches are skipped, so task retries are idempotent. Before a
        file is replaced, it is backed up to ``keep_as`` unless that is null. A file that cannot be
        written is left unchanged and yields a single row containing the ``error``.
        """
        uri = self._uri
        groups = repartition_across_cores(blocks, "path").groupBy("path")
        return groups.applyInArrow(
            lambda group: _concatenate_blocks(uri, staging, group),
            from_arrow_schema(_BLOCK_SCHEMA),
        )

    def inspect(self, blocks: DataFrame) -> DataFrame:
        """Add each block's file ``size`` (null if missing) and whether its checksum ``matches``."""
        schema = f"{blocks.schema.toDDL()}, size long, matches boolean"
        return repartition_across_cores(blocks, "path", "offset").mapInArrow(
            partial(_verify_blocks, self._uri), schema
        )


def _folder(uri: str) -> fs.FileSystem:
    filesystem, root = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(root, filesystem)


def _render_blocks(
    uri: str, staging: str, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    part_path = f"{staging}/{uuid.uuid4().hex}.part"
    offset = 0
    with _folder(uri).open_output_stream(part_path, compression=None) as output:
        for batch in filter(len, batches):
            run_ends = (
                pc.run_end_encode(batch[name]).run_ends for name in ("path", "stretch")
            )
            block_ends, blocks = np.union1d(*run_ends).tolist(), []
            for lines in (
                batch[start:stop] for start, stop in zip([0, *block_ends], block_ends)
            ):
                records = pa.ListArray.from_arrays([0, len(lines)], lines["record"])
                data = pc.binary_join(records, b"\n")[0].as_py() + b"\n"
                output.write(data)
                blocks.append(
                    {
                        "path": lines["path"][0].as_py(),
                        "holder": part_path,
                        "checksum": _checksum(data),
                        "offset": offset,
                        "length": len(data),
                        "rows": len(lines) - lines["line_no"].null_count,
                        "last_line": lines["line_no"][-1].as_py(),
                        "digest": np.bitwise_xor.reduce(lines["digest"].to_numpy()),
                    }
                )
                offset += len(data)
            yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _concatenate_blocks(uri: str, staging: str, table: pa.Table) -> pa.Table:
    files = _folder(uri)
    path = table["path"][0].as_py()
    backup_path = table["keep_as"][0].as_py()
    blocks = table.sort_by("last_line", null_placement="at_start").to_pylist()
    *offsets, size = np.cumsum([0, *(block["length"] for block in blocks)]).tolist()
    output_blocks = [
        block | {"holder": path, "offset": offset}
        for block, offset in zip(blocks, offsets)
    ]
    try:
        if _size(files, path) != size or any(
            _read(files, path, expected) is None for expected in output_blocks
        ):
            temp_path = f"{staging}/{uuid.uuid4().hex}.whole"
            with files.open_output_stream(temp_path, compression=None) as output:
                for block in blocks:
                    if (data := _read(files, block["holder"], block)) is None:
                        raise OSError(f"{block['holder']} changed during the delivery")
                    output.write(data)
            if backup_path:
                _copy(files, path, backup_path)
            files.create_dir(posixpath.dirname(path))
            files.move(temp_path, path)
    except OSError as error:
        output_blocks = [{"path": path, "error": str(error)}]
    return pa.Table.from_pylist(output_blocks, _BLOCK_SCHEMA)


def _verify_blocks(uri: str, batches: Iterator) -> Iterator[pa.RecordBatch]:
    files = _folder(uri)
    for batch in batches:
        sizes, matches = [], []
        for block in batch.select(["path", "offset", "length", "checksum"]).to_pylist():
            sizes.append(_size(files, block["path"]))
            in_bounds = block["length"] and block["offset"] + block["length"] <= (
                sizes[-1] or 0
            )
            matches.append(bool(in_bounds and _read(files, block["path"], block)))
        batch = batch.append_column("size", pa.array(sizes, pa.int64()))
        yield batch.append_column("matches", pa.array(matches, pa.bool_()))


def _read(files: fs.FileSystem, holder: str, block: dict) -> bytes | None:
    """Read a block's bytes from the file ``holder``, or return None on a checksum mismatch."""
    with files.open_input_file(holder) as file:
        data = file.read_at(block["length"], block["offset"])
    return data if _checksum(data) == block["checksum"] else None


def _copy(files: fs.FileSystem, source: str, target: str) -> None:
    files.create_dir(posixpath.dirname(target))
    with files.open_input_file(source) as src, files.open_output_stream(
        target, None
    ) as dst:
        shutil.copyfileobj(src, dst)


def _size(files: fs.FileSystem, path: str) -> int | None:
    return files.get_file_info(path).size


def _checksum(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
