"""Column expressions over materialized paths.

Paths are '/'-joined names. Every function here is a native Spark expression,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def child_path(path: Column | str, name: Column | str) -> Column:
    """path + '/' + name, or name alone when path is empty."""
    return F.concat_ws("/", F.nullif(_c(path), F.lit("")), _c(name))


def object_key(folder_path: Column | str, filename: Column | str) -> Column:
    """Destination key of a file: its folder path and name joined by '/'."""
    return child_path(folder_path, filename)


def path_depth(path: Column | str) -> Column:
    """Number of '/' characters in the path."""
    p = _c(path)
    return (F.length(p) - F.length(F.replace(p, F.lit("/"), F.lit("")))).cast("int")


def relative_path(path: Column | str, segments: int = 2) -> Column:
    """Drop the first `segments` segments (and the '/' after them), then trim '/' at both ends.

    'Clients/A/Tax/2024/' gives 'Tax/2024'; 'Clients/A' gives ''; 'Clients' stays.
    """
    pattern = "^" + "/".join(["[^/]+"] * segments) + "/?"
    return F.btrim(F.regexp_replace(_c(path), pattern, ""), F.lit("/"))


def base_name(path: Column | str) -> Column:
    """Text after the last '/', or the whole path when it has none."""
    return F.substring_index(_c(path), "/", -1)


def parent_path(path: Column | str) -> Column:
    """Text before the last '/'; NULL when the path has no '/'."""
    p = _c(path)
    before_last = F.substring(p, F.lit(1), F.length(p) - F.length(base_name(p)) - F.lit(1))
    return F.when(F.instr(p, "/") > 0, before_last)


def folder_key(path: Column | str) -> Column:
    """The path with all trailing '/' removed and exactly one added."""
    return F.concat(F.rtrim(_c(path), F.lit("/")), F.lit("/"))


def has_prefix(text: Column | str, prefix: Column | str) -> Column:
    """Literal, case-sensitive prefix test; a NULL prefix matches nothing."""
    return F.startswith(_c(text), _c(prefix))


def source_url(document_id: Column | str, link_prefix: str) -> Column:
    """Source link of a file: a fixed prefix followed by its id."""
    return F.concat(F.lit(link_prefix), _c(document_id))


def has_parent_segment(key: Column | str) -> Column:
    """True when a '/'-separated segment of the key is exactly '..'."""
    return F.array_contains(F.split(_c(key), "/", -1), "..")
