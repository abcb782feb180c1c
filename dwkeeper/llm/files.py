"""Files that tasks write into and read from a shared folder.

A task writes under a name that no other attempt uses and reports it in its result rows, so
files of lost or repeated attempts are never read. Folders may be local paths or any address
that ``pyarrow.fs`` opens.
"""

from __future__ import annotations

from uuid import uuid4

from pyarrow import fs


def create(folder: str, suffix: str):
    """``(path, stream)`` of a new file; the caller closes the stream."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(path: str):
    """The file for reading at any position."""
    system, path = fs.FileSystem.from_uri(path)
    return system.open_input_file(path)
