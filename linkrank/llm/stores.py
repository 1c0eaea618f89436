"""Plain files that tasks write to and read from the cluster's shared storage.

Paths are URIs of any store that pyarrow opens.  A file is written beside its
final name and then moved there, so a task that is run again, after an executor
was lost, leaves one whole file.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _at(uri: str) -> tuple[fs.FileSystem, str]:
    uri = re.sub("^s3[an]://", "s3://", uri)  # Hadoop's names for the same store
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{os.path.abspath(uri)}")


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """A file to write; it appears under ``uri`` when whole."""
    store, path = _at(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part, compression=None) as out:
        yield out
    store.move(part, path)


def open_file(uri: str) -> pa.NativeFile:
    """A file to read from any place; local ones are mapped into memory, not copied."""
    store, path = _at(uri)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(path)
    return store.open_input_file(path)


def write_arrays(uri: str, about: dict, arrays: list[np.ndarray]) -> None:
    """One file of arrays, with ``about`` and their kinds in a JSON footer."""
    with new_file(uri) as out:
        for x in arrays:
            out.write(x.tobytes() + bytes(-x.nbytes % 8))
        footer = json.dumps(about | {"arrays": [[len(x), x.dtype.str] for x in arrays]}).encode()
        out.write(footer + len(footer).to_bytes(8, "little"))


def read_arrays(uri: str) -> tuple[dict, list[np.ndarray]]:
    """What ``write_arrays`` wrote; arrays of local files stay in the mapped file."""
    source = open_file(uri)
    whole = source.read_buffer(source.size())
    length = int.from_bytes(whole.slice(len(whole) - 8).to_pybytes(), "little")
    about = json.loads(whole.slice(len(whole) - 8 - length, length).to_pybytes())
    arrays, at = [], 0
    for n, kind in about["arrays"]:
        arrays.append(np.frombuffer(whole, kind, n, at))
        at += arrays[-1].nbytes + -arrays[-1].nbytes % 8
    return about, arrays
