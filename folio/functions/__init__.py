"""Scalar column expressions: paths, timestamps, MIME detection and ids."""
from folio.functions.paths import (
    base_name,
    child_path,
    folder_key,
    has_parent_segment,
    has_prefix,
    object_key,
    parent_path,
    path_depth,
    relative_path,
    source_url,
)
from folio.functions.timestamps import parse_timestamp

__all__ = [
    "base_name", "child_path",
    "folder_key", "has_parent_segment", "has_prefix", "object_key",
    "parent_path", "parse_timestamp", "path_depth", "relative_path", "source_url",
]
