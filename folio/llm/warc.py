"""Metadata and plain-text records derived from web archive (WARC) responses."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.html_text import read_page

SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, payload_digest string, "
    "content_type string, record string"
)
_COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
# Compressed bytes read at once; what was read before a fault is kept.
_PIECE = 1 << 16

Headers = list[tuple[str, str]]


def read_headers(data: bytes) -> tuple[str, Headers, bytes]:
    """The first line, the header fields in order, and what follows the empty line."""
    head, _, body = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields: Headers = []
    for line in lines:
        if line[:1] in (" ", "\t") and fields:  # a field that goes on
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return first, fields, body


def field(fields: Headers, name: str) -> str | None:
    return next((v for k, v in fields if k.lower() == name.lower()), None)


def _joined_chunks(body: bytes) -> tuple[bytes, bool]:
    """The content of a chunked body, and whether it has its last chunk. Archives may have joined the
    chunks already; such a body stays as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0 and (size := re.match(rb"[0-9a-fA-F]{1,8}\s*(?:;|\Z)", body[at:end])):
        length = int(size[0].strip(b"; \t"), 16)
        if not length:
            return b"".join(parts), True
        parts.append(body[end + 2:end + 2 + length])
        at = end + 4 + length
    return (b"".join(parts), False) if parts else (body, True)


def _inflated(body: bytes, bits: int) -> tuple[bytes, bool] | None:
    """The content of all members of a compressed body, and whether the last one is whole; None if
    nothing can be read."""
    parts, at = [], 0
    while at < len(body):
        member = zlib.decompressobj(bits)
        while at < len(body) and not member.eof:
            piece = body[at:at + _PIECE]
            try:
                parts.append(member.decompress(piece))
            except zlib.error:
                return (b"".join(parts), False) if parts else None
            at += len(piece) - len(member.unused_data)
        if not member.eof:
            return b"".join(parts), False
        if not body.startswith(b"\x1f\x8b", at):
            break  # padding
    return b"".join(parts), True


def read_body(fields: Headers, body: bytes) -> tuple[bytes | None, bool]:
    """The response body without transfer and content coding (None if it can't be read), and whether
    it is whole."""
    whole = True
    if "chunked" in (field(fields, "Transfer-Encoding") or "").lower():
        body, whole = _joined_chunks(body)
    coding = (field(fields, "Content-Encoding") or "identity").lower()
    if coding in ("identity", ""):
        return body, whole
    # By the header of the data: gzip or zlib. Some servers send deflate without any.
    for bits in {"gzip": (47,), "x-gzip": (47,), "deflate": (47, -15)}.get(coding, ()):
        if found := _inflated(body, bits):
            return found[0], found[1] and whole
    return None, whole


def body_text(kind: str, body: bytes) -> str:
    """The body as text, in the charset that the header or the page's first bytes name."""
    named = _CHARSET.search(kind.encode()) or _CHARSET.search(body[:1024])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derived_record(kind: str, content_type: str, block: str, source: Headers) -> tuple:
    """A row of SCHEMA with a whole record. Its id depends only on the source's id and the type."""
    refers_to = field(source, "WARC-Record-ID")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>"
    data = block.encode("utf-8", "replace")
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", refers_to),
        ("WARC-Target-URI", field(source, "WARC-Target-URI")), ("WARC-Date", field(source, "WARC-Date")),
        ("WARC-Warcinfo-ID", field(source, "WARC-Warcinfo-ID")),
        ("WARC-Source-Payload-Digest", field(source, "WARC-Payload-Digest")),
        ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type), ("Content-Length", str(len(data))),
    ]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return (
        kind, record_id, refers_to, field(source, "WARC-Target-URI"), field(source, "WARC-Payload-Digest"),
        content_type, f"WARC/1.0\r\n{head}\r\n{data.decode('utf-8')}\r\n",
    )


def derive(record: bytes | None) -> list[tuple]:
    """The metadata record of a response, and its conversion record if it holds readable text."""
    version, source, block = read_headers(record or b"")
    if not version.startswith("WARC/") or (field(source, "WARC-Type") or "").lower() != "response":
        return []
    length = field(source, "Content-Length")
    block = block[:int(length)] if length and length.isdigit() else block.removesuffix(b"\r\n\r\n")
    status, headers, raw = read_headers(block)
    kind = (field(headers, "Content-Type") or "").lower()
    body, whole = read_body(headers, raw)
    html = "html" in kind
    text = body_text(kind, body) if body is not None and (html or kind.startswith("text/")) else None
    about = {"source": source, "status": status, "http_headers": headers, "payload_bytes": len(raw), "whole": whole}
    if html and text is not None:
        page = read_page(text)
        about |= {"title": page.title, "links": page.links}
        text = page.shown()
    rows = [derived_record("metadata", "application/json", json.dumps(about, ensure_ascii=False), source)]
    if text is not None:
        rows.append(derived_record("conversion", "text/plain", text, source))
    return rows


def derive_records(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records of WARC response records (one whole record a row, binary).

    Every response gives a `metadata` record: JSON with all WARC and HTTP header fields of the
    source in order, its status line, payload size, title and links, and whether the body is whole or
    breaks off. A response with readable HTML or
    plain text also gives a `conversion` record with its visible text. Both name the source in
    WARC-Refers-To and keep its URI, date and payload digest. Ids are derived from the source's, so
    a task that runs again writes the same records.

    Rows that are null, empty, no WARC record or of another type give nothing. A response without a
    record id gives records that refer to nothing. Repeated rows give repeated records; other
    columns are unused.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for record in batch.column(0):
                new = derive(record.as_py())
                rows += new
                held += sum(len(r[-1]) for r in new)
                if held > 8_000_000:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)

    return responses.select(record_col).mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_COLUMNS)
    return pa.RecordBatch.from_arrays([pa.array(list(c), pa.string()) for c in columns], _COLUMNS)


def write_warc(records: DataFrame, path: str, warc_type: str) -> None:
    """Write the records of one type as gzipped WARC files, one for each partition, under `path`."""
    chosen = records.filter(F.col("warc_type") == warc_type).select("record")
    # A record ends in two line breaks; the writer adds the second.
    chosen.write.option("lineSep", "\r\n").option("compression", "gzip").text(path)
