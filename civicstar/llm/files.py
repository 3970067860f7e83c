"""Files that tasks write to and read from a folder which all executors share."""

from __future__ import annotations

import re

from pyarrow import fs


def shared_files(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if re.match(r"[a-zA-Z][\w+.-]*:", path):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path
