"""Plain binary files in the session's shared storage, from driver and tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and the path within it for a URI or a local path."""
    if "://" in uri or uri.startswith("file:"):
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + rest.lstrip("/")
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri


def map_array(uri: str, dtype: str) -> np.ndarray:
    """A flat number file as an array: memory-mapped where storage is local,
    else read whole (files are one task's output, so bounded)."""
    store, path = file_system(uri)
    if store.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.frombuffer(pa.memory_map(path).read_buffer(), dtype)
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype)
