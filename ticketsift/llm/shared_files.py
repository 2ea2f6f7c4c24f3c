"""Plain files in folders that all executors share."""

from __future__ import annotations

import os

from pyarrow.fs import FileSystem


def open_folder(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI (``file:``, ``hdfs:``, ``s3:``, ...) and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return FileSystem.from_uri(path if "://" in path else f"file://{os.path.abspath(path)}")
