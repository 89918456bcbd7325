"""Files that tasks write and read themselves, in the storage that all executors share."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, stem: str, suffix: str) -> str:
    """A name in ``folder`` that no other attempt of any task uses."""
    return f"{folder.rstrip('/')}/{stem}-{uuid.uuid4().hex}{suffix}"


def open_output(uri: str) -> pa.NativeFile:
    """Open a file for writing and make its folder if needed."""
    files, path = _located(uri)
    files.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return files.open_output_stream(path, compression=None)


def open_stream(uri: str) -> pa.NativeFile:
    files, path = _located(uri)
    return files.open_input_stream(path, compression=None)


def open_random_access(uri: str) -> pa.NativeFile:
    files, path = _located(uri)
    return files.open_input_file(path)
