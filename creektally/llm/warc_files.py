"""WARC file discovery and a manifest-based commit protocol.

Each write includes its ID in its file names and keeps a manifest in the same directory. The manifest
is empty until the write commits, then lists the files from the task attempts that Spark accepted.
This avoids renaming archives, which requires a copy on object stores. Files without a manifest are
always treated as committed.
"""

import io
import re
import uuid
from dataclasses import dataclass, field
from functools import cache
from typing import BinaryIO

from pyarrow import fs

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_MANIFEST_PREFIX = "_manifest-"
_PART_FILE_PATTERN = re.compile(r"(?P<folder>.*)/part-(?P<write>[0-9a-f]{32})-[^/]*")


def file_system_of(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and a path within it."""
    scheme, separator, rest = uri.partition("://")
    return fs.FileSystem.from_uri(
        _SCHEME_ALIASES.get(scheme, scheme) + separator + rest
    )


def open_archive(file_system: fs.FileSystem, path: str) -> BinaryIO:
    """Open an archive as a buffered, seekable input stream."""
    return io.BufferedReader(file_system.open_input_file(path), 2**18)


def list_archives(uri: str) -> list[fs.FileInfo]:
    """Recursively list committed, non-hidden archives. If ``uri`` is a file, list only that file."""
    file_system, path = file_system_of(uri)
    if (path_info := file_system.get_file_info(path)).is_file:
        return [path_info]
    entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
    files = {entry.path: entry for entry in entries if entry.is_file}

    @cache
    def read_manifest(manifest_path: str) -> set[str]:
        with file_system.open_input_stream(manifest_path) as stream:
            return set(stream.read().decode().split())

    def is_visible(file: fs.FileInfo) -> bool:
        if re.search(r"(^|/)[._]", file.path.removeprefix(path)):
            return False
        match = _PART_FILE_PATTERN.fullmatch(file.path)
        manifest_path = (
            match and f"{match['folder']}/{_MANIFEST_PREFIX}{match['write']}"
        )
        return manifest_path not in files or file.base_name in read_manifest(
            manifest_path
        )

    return [
        f
        for name, f in files.items()
        if name.endswith((".warc", ".warc.gz")) and is_visible(f)
    ]


@dataclass(frozen=True)
class AtomicWrite:
    """A write to a directory whose files become visible atomically on commit."""

    uri: str
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def create(self, suffix: str) -> tuple[str, BinaryIO]:
        """Create a part file for this write and return its name and output stream."""
        file_system, directory = file_system_of(self.uri)
        file_name = f"part-{self.name}-{uuid.uuid4().hex}{suffix}"
        return file_name, file_system.open_output_stream(
            f"{directory}/{file_name}", None, 2**20
        )

    def publish(self, file_names: list[str]) -> None:
        """Commit exactly the given files by replacing this write's manifest."""
        file_system, directory = file_system_of(self.uri)
        file_system.create_dir(directory)
        temp_path = f"{directory}/.{_MANIFEST_PREFIX}{self.name}"
        with file_system.open_output_stream(temp_path) as manifest:
            manifest.write("".join(f"{name}\n" for name in file_names).encode())
        file_system.move(temp_path, f"{directory}/{_MANIFEST_PREFIX}{self.name}")
