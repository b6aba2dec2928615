"""Fetching file content from a live source, on the executors.

The table form of fetching is a left join of the pending files to a table of
fetch results (see operators.staging.fetch_content). For files reachable by
URI, `read_heads` opens each file in a task and returns its leading bytes
with a status: 200 when read, 404 when the file does not exist, 500 for any
other failure. Whole files are never pulled into rows; the copy streams them
(sources.objects.FileStore.copy_objects).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

from folio.functions.mime import HEAD_BYTES

HEAD_RESULT = "document_id string, status int, content binary"


def _read_batches(n: int):
    def run(batches):
        import pyarrow.fs as pafs

        for pdf in batches:
            status, content = [], []
            for uri in pdf["source_uri"]:
                try:
                    fs, path = pafs.FileSystem.from_uri(uri)
                    with fs.open_input_stream(path) as f:
                        content.append(f.read(n))
                    status.append(200)
                except FileNotFoundError:
                    status.append(404)
                    content.append(None)
                except Exception:
                    status.append(500)
                    content.append(None)
            yield pd.DataFrame(
                {"document_id": pdf["document_id"], "status": status, "content": content}
            )

    return run


def read_heads(files: DataFrame, n: int = HEAD_BYTES, parallelism: int | None = None) -> DataFrame:
    """(document_id, status, content) for rows with columns document_id and source_uri."""
    k = parallelism or files.sparkSession.sparkContext.defaultParallelism
    rows = files.select("document_id", "source_uri").repartition(k, "document_id")
    return rows.mapInPandas(_read_batches(n), HEAD_RESULT)
