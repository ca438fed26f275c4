"""I/O for multi-member gzip files, which tasks write in full and read by byte range.

Folders are paths or URIs on any filesystem that PyArrow can access from the executors.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

from pyarrow.fs import FileSystem, LocalFileSystem

_COMPRESSION_LEVEL = 4
_MAX_FILE_BYTES = 1 << 30
_MAX_FILE_MEMBERS = 100_000
_MAX_OPEN_FILES = 32
# Compressed bytes to decompress per scan step. Deflate data expands by at most about 1000x.
_SCAN_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 22
_HEAD_BYTES = 1 << 20
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def write_members(
    folder: str, suffix: str, members: Iterator[tuple[bytes, dict]]
) -> Iterator[dict]:
    """Write each member's content and yield its metadata with ``file``, ``offset`` and ``length`` added.

    Each file is written to a temporary path and renamed to its content hash once complete. Writes are therefore
    idempotent: a retried task produces the same file and never alters one that another attempt has reported.
    """
    fs, root = _resolve_filesystem(folder)
    for first_member in members:
        fs.create_dir(root)
        temp_path, digest, entries, size = (
            f"{root}/.{uuid.uuid4().hex}.open",
            hashlib.sha1(),
            [],
            0,
        )
        with fs.open_output_stream(temp_path, compression=None) as output:
            for content, metadata in chain([first_member], members):
                compressed = gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
                output.write(compressed)
                digest.update(compressed)
                entries.append({**metadata, "offset": size, "length": len(compressed)})
                size += len(compressed)
                if size >= _MAX_FILE_BYTES or len(entries) == _MAX_FILE_MEMBERS:
                    break
        file_name = digest.hexdigest() + suffix
        fs.move(temp_path, f"{root}/{file_name}")
        yield from ({**metadata, "file": file_name} for metadata in entries)


def scan_members(folder: str, file: str) -> Iterator[tuple[bytes, int, dict]]:
    """Scan a file's gzip members in bounded memory.

    Yields each member's first megabyte, its uncompressed size, and its ``file``, ``offset`` and ``length``.
    """
    fs, root = _resolve_filesystem(folder)
    with fs.open_input_stream(
        f"{root}/{file}", compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        offset, compressed = 0, b""
        while compressed := compressed or stream.read(_SCAN_BYTES):
            decompressor, head, size, length = (
                zlib.decompressobj(_GZIP_FORMAT),
                b"",
                0,
                0,
            )
            while not decompressor.eof:
                if not (compressed := compressed or stream.read(_SCAN_BYTES)):
                    raise OSError(f"{file} ends inside the member at byte {offset}")
                content = decompressor.decompress(compressed)
                head += content[: _HEAD_BYTES - len(head)]
                size, length = size + len(content), length + len(compressed) - len(
                    decompressor.unused_data
                )
                compressed = decompressor.unused_data
            yield head, size, {"file": file, "offset": offset, "length": length}
            offset += length


class MemberReader:
    """Reads gzip members from the files in one folder, keeping an LRU cache of open file handles."""

    def __init__(self, folder: str):
        self._files, self._root = _resolve_filesystem(folder)
        self._open = {}

    def read(self, file: str, offset: int, length: int) -> bytes:
        handle = self._open.pop(file, None) or self._files.open_input_file(
            f"{self._root}/{file}"
        )
        self._open[file] = handle
        if len(self._open) > _MAX_OPEN_FILES:
            self._open.pop(next(iter(self._open))).close()
        return gzip.decompress(handle.read_at(length, offset))

    def close(self) -> None:
        while self._open:
            self._open.popitem()[1].close()


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith(("/", "file:")):
        return LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
