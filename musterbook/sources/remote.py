"""Executor-side I/O for landing folders: list directories and read files or byte ranges.

This module imports nothing else from the package, so its functions can be serialized with a task.
"""

from __future__ import annotations

import codecs
import contextlib
import itertools
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_SCHEME_AND_HOST = re.compile(r"[a-z][a-z0-9+.-]*:(//[^/]*)?")
_QUOTED_FIELD = re.compile(rb'"(?<![^,\r\n]")[^"]*(?:""[^"]*)*(?P<closed>")?')
_FIELD_OR_RECORD_END = re.compile(_QUOTED_FIELD.pattern + rb"|(?P<record_end>[\r\n])")
_LINE_END = re.compile(rb"[\r\n]")
_LOOK_AHEAD_BYTES = 1 << 16


def make_row_mapper(
    expand_row: Callable[[dict], Iterable[dict]], schema: pa.Schema, rows_per_batch: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that emits one row per ``expand_row`` result, merged with its input row."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row | added_cols
            for batch in batches
            for row in batch.to_pylist()
            for added_cols in expand_row(row)
        )
        while batch_rows := list(itertools.islice(rows, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return map_batches


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or URI to a file system and path. ``location`` must not be percent-encoded."""
    prefix = match.group() if (match := _SCHEME_AND_HOST.match(location)) else ""
    return fs.FileSystem.from_uri(
        (prefix.replace("s3a:", "s3:") or "file://") + quote(location[len(prefix) :])
    )


def list_files(folder: dict) -> Iterator[dict]:
    """Yield metadata for each file directly inside the folder's ``directory``."""
    file_system, path = open_location(folder["directory"])
    for entry in file_system.get_file_info(fs.FileSelector(path)):
        if entry.is_file:
            yield {
                "file_name": entry.base_name,
                "size_bytes": entry.size,
                "file_last_modified": entry.mtime_ns // 1000,
                "path": f"{folder['directory'].rstrip('/')}/{entry.base_name}",
            }


def open_listed(listed_file: dict) -> pa.NativeFile:
    """Open the file at ``path``, raising ``FileNotFoundError`` if its size no longer matches ``size_bytes``."""
    file_system, path = open_location(listed_file["path"])
    stream = file_system.open_input_file(path)
    if stream.size() != listed_file["size_bytes"]:
        stream.close()
        raise FileNotFoundError("the listed version has been replaced")
    return stream


def inspect_range(span: dict) -> Iterator[dict]:
    """Find the first record boundary and the final quote state of the CSV lines from ``start`` to ``stop``.

    Both depend on whether the range starts inside quotes, which only the preceding ranges can determine, so results
    are computed for both starting states. Yields an empty dict if the file cannot be read.
    """
    try:
        with open_listed(span) as stream:
            start = _find_line_start(stream, span["start"])
            stop = _find_line_start(stream, span["stop"])
            lines = stream.read_at(stop - start, start).removeprefix(
                b"" if start else codecs.BOM_UTF8
            )
    except OSError:
        yield {}
        return
    quote_prefixed = b'"' + lines
    boundaries = (
        start + match.start()
        for match in _FIELD_OR_RECORD_END.finditer(quote_prefixed)
        if match["record_end"]
    )
    yield {
        "outside": {"cut": start, "ends_quoted": _ends_inside_quotes(lines)},
        "inside": {
            "cut": next(boundaries, None),
            "ends_quoted": _ends_inside_quotes(quote_prefixed),
        },
    }


def read_range(span: dict) -> Iterator[dict]:
    """Read a byte range as ``file_bytes``. Ranges after the first get the header prepended to parse independently.

    ``file_bytes`` is null if the read fails. The load then logs the file as failed, and the next run retries it.
    """
    content = None
    if span["start"] is not None:
        with contextlib.suppress(OSError), open_listed(span) as stream:
            header = _read_header_bytes(stream) if span["start"] else b""
            content = header + stream.read_at(
                span["stop"] - span["start"], span["start"]
            )
    yield {"file_bytes": content}


def _ends_inside_quotes(lines: bytes) -> bool:
    return any(
        not field["closed"] for field in deque(_QUOTED_FIELD.finditer(lines), maxlen=1)
    )


def _find_line_start(stream: pa.NativeFile, offset: int) -> int:
    """Align ``offset`` forward to a line start past the header. An offset of 0 is returned unchanged."""
    return offset and _find_next_line_start(
        stream, max(offset, len(_read_header_bytes(stream))) - 1
    )


def _find_next_line_start(stream: pa.NativeFile, offset: int) -> int:
    while offset < stream.size():
        buffer = stream.read_at(_LOOK_AHEAD_BYTES, offset)
        if match := _LINE_END.search(buffer):
            return offset + match.end()
        offset += _LOOK_AHEAD_BYTES
    return stream.size()


def _read_header_bytes(stream: pa.NativeFile) -> bytes:
    """Read the file through the end of its header, which may follow empty lines and span multiple lines."""
    header = header_without_bom = b""
    while len(header) < stream.size() and (
        not header_without_bom.strip(b"\r\n") or _ends_inside_quotes(header_without_bom)
    ):
        header = stream.read_at(_find_next_line_start(stream, len(header)), 0)
        header_without_bom = header.removeprefix(codecs.BOM_UTF8)
    return header
