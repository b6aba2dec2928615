"""Declared schemas of every table the catalog sync reads or writes.

The schemas are fixed: tables are read with them, never inferred, and a
missing staging or state table is created empty with its schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, TS, BIN = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.BooleanType(),
    T.TimestampType(),
    T.BinaryType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_NODES = _schema(
    ("id", S), ("parent_id", S), ("type", S), ("name", S), ("size", L),
    ("modified_at", S), ("content_type", S), ("listed_at", TS),
)
SOURCE_BLOBS = _schema(("document_id", S), ("status", I), ("content", BIN))
STAGED_FILES = _schema(
    ("document_id", S), ("filename", S), ("folder_path", S), ("size_bytes", L),
    ("content_type", S), ("modified_at", TS), ("exported_at", TS), ("processed", B),
)
STAGED_FOLDERS = _schema(
    ("folder_id", S), ("folder_path", S), ("exported_at", TS), ("processed", B),
)
SYNC_STATE = _schema(("key", S), ("value", S), ("updated_at", TS))
ACCOUNTS = _schema(("id", S), ("root_path", S), ("match_group_id", S))
CATALOG_FOLDERS = _schema(
    ("id", S), ("account_id", S), ("name", S), ("path", S), ("parent_id", S),
    ("deleted_at", TS),
)
CATALOG_DOCUMENTS = _schema(
    ("id", S), ("document_id", S), ("file_name", S), ("source_url", S),
    ("uploaded_date", TS), ("file_size_bytes", L), ("source", S), ("account_id", S),
    ("original_file_type", S), ("status", S), ("folder_id", S), ("match_group_id", S),
    ("enqueued_at", TS), ("priority", I), ("deleted_at", TS),
)
COPY_OUTCOMES = _schema(
    ("document_id", S), ("object_key", S), ("outcome", S), ("mime", S), ("error", S),
)
FOLDER_OUTCOMES = _schema(
    ("folder_id", S), ("folder_key", S), ("depth", I), ("outcome", S),
)
OBJECTS = _schema(
    ("object_key", S), ("mime", S), ("content", BIN), ("document_id", S),
    ("exported_at", TS),
)
FOLDER_OBJECTS = _schema(("folder_key", S), ("depth", I))

FETCH_ATTEMPTS = _schema(
    ("document_id", S), ("run_at", TS), ("status", I), ("bytes_received", L),
)

TABLES: dict[str, T.StructType] = {
    "source_nodes": SOURCE_NODES,
    "source_blobs": SOURCE_BLOBS,
    "staged_files": STAGED_FILES,
    "staged_folders": STAGED_FOLDERS,
    "sync_state": SYNC_STATE,
    "accounts": ACCOUNTS,
    "fetch_attempts": FETCH_ATTEMPTS,
    "catalog_folders": CATALOG_FOLDERS,
    "catalog_documents": CATALOG_DOCUMENTS,
}

# Columns that must never be NULL, per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "source_nodes": ("id", "parent_id", "type", "name"),
    "source_blobs": ("document_id", "status"),
    "staged_files": ("document_id", "filename", "folder_path", "exported_at", "processed"),
    "staged_folders": ("folder_id", "folder_path", "exported_at", "processed"),
    "sync_state": ("key", "value", "updated_at"),
    "accounts": ("id",),
    "fetch_attempts": ("document_id", "run_at"),
    "catalog_folders": ("id", "account_id", "name", "path"),
    "catalog_documents": ("id",),
}

# Columns by which published tables are partitioned.
PARTITIONS: dict[str, tuple[str, ...]] = {"staged_files": ("processed",), "staged_folders": ("processed",)}

# Tables a first run may lack; they read as empty.
CREATABLE = ("staged_files", "staged_folders", "sync_state")
