"""Opens shared storage from within tasks, where Spark's own readers aren't at hand."""

from __future__ import annotations

import re

import pyarrow.fs as pafs


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and the path on it for a local path or a URI as Spark spells it (``file:/x``, ``s3a://...``)."""
    local = re.sub(r"^file:/+", "/", uri)
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", local))
