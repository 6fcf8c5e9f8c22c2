"""Web archives (WARC) in Zstandard form: written from a table of pages and read back.

An archive starts with a skippable frame that holds the compression
dictionary, and has one frame per record after it.  The reader loads the
dictionary, decodes frame by frame, and checks every record: its header
lines, the lengths of block and payload, and the payload's digest.

A page whose payload equals an earlier one is written as a *revisit*, which
has the HTTP head only and names the record with the payload.

Archives are files in a folder that all executors share, opened by pyarrow's
file systems, and each is written and read as a stream.  An attempt that fails
leaves a file that no manifest names.

Results for unusual input: a null payload is an empty one; a null address is
written as the record's own id; repeated rows with equal ids are all
responses, or all revisits of a smaller id; pages without an id are responses
with an empty one; an empty table gives no archive and no record; a record
that fails a check is returned with its ``error``.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.stored import stored

DICTIONARY_FRAME = 0x184D2A5D
ZSTANDARD_FRAME = 0xFD2FB528
DICTIONARY_BYTES = 32_768
# The dictionary is learnt from the first bytes of so many pages.
DICTIONARY_PAGES = 300
DICTIONARY_PAGE_BYTES = 65_536
READ_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, payload_digest string,"
    " payload_bytes long, refers_to string, payload binary, error string"
)


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One record: a response, or a revisit if it refers to another page."""
    own_id = RECORD_ID.format(page_id)
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head if refers_to is not None else head + payload
    lines = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": own_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else own_id[1:-1],
        "WARC-Payload-Digest": "sha1:" + digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        lines |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": RECORD_ID.format(refers_to)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one record; ``error`` says which check it fails."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = dict(re.findall(r"^([!-9;-~]+):[ \t]*(.*?)[ \t]*$", "\n".join(lines), re.M))
    known = {k.lower(): v for k, v in fields.items()}
    length = known.get("content-length", "")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    full = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", http)
    found = {
        "record_id": known.get("warc-record-id"),
        "record_type": known.get("warc-type"),
        "target_uri": known.get("warc-target-uri"),
        "date": known.get("warc-date"),
        "payload_digest": known.get("warc-payload-digest", "").removeprefix("sha1:"),
        "payload_bytes": int(full[1]) if full else None,
        "refers_to": known.get("warc-refers-to"),
        "payload": payload if known.get("warc-type") == "response" else None,
        "error": None,
    }
    if not version.startswith("WARC/1.") or len(fields) != len(lines):
        found["error"] = "malformed header"
    elif not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        found["error"] = "wrong block length"
    elif not full:
        found["error"] = "no payload length"
    elif found["payload"] is not None and len(payload) != found["payload_bytes"]:
        found["error"] = "wrong payload length"
    elif found["payload"] is not None and digest(payload) != found["payload_digest"]:
        found["error"] = "wrong payload digest"
    return found


def read_records(stream) -> Iterator[dict]:
    """The records of an open archive; a broken frame ends it with an error."""
    start = stream.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        data = stream.read(struct.unpack("<I", start[4:])[0])
        if data[:4] == struct.pack("<I", ZSTANDARD_FRAME):
            data = zstandard.ZstdDecompressor().decompress(data)
        dictionary, start = zstandard.ZstdCompressionDict(data), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while start := start or stream.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        try:
            while not frame.eof:
                if not (start := start or stream.read(READ_BYTES)):
                    raise zstandard.ZstdError("the archive ends within a frame")
                parts.append(frame.decompress(start))
                start = frame.unused_data
        except zstandard.ZstdError as broken:
            yield dict.fromkeys(x.split()[0] for x in RECORD_SCHEMA.split(",")) | {"error": str(broken)}
            return
        yield parse_record(b"".join(parts))


def find_revisits(pages: DataFrame, id_column: str, payload_column: str, least_bytes: int = 0) -> DataFrame:
    """``id``, SHA-1 ``print`` and ``refers_to`` of the pages whose payload a page with a smaller id has, too."""
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    prints = pages.where(F.length(payload) >= least_bytes).select(F.col(id_column).alias("id"), F.sha1(payload).alias("print"))
    prints = stored(prints, "warc")
    firsts = prints.groupBy("print").agg(F.min("id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    return prints.join(firsts, "print").where("id > refers_to").select("id", "print", "refers_to").distinct()


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark names it, and the path in it; Arrow knows Spark's s3a and s3n as s3."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    least_bytes: int = 0,
) -> DataFrame:
    """Write an archive per partition below ``folder``; returns their ``path`` and number of ``records``.

    Payloads under ``least_bytes`` are always written in full.
    """
    revisits = find_revisits(pages, id_column, payload_column, least_bytes).withColumnsRenamed({"id": "known", "print": "known_print"})
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    # Ids first, so that no partition sends pages that are not chosen.
    chosen = [x[0] for x in rows.select("id").orderBy(F.xxhash64("id")).limit(DICTIONARY_PAGES).collect()]
    starts = rows.where(F.col("id").isin(chosen)).select(F.substring("payload", 1, DICTIONARY_PAGE_BYTES)).limit(DICTIONARY_PAGES)
    sample = [bytes(x[0]) for x in starts.collect() if x[0]]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform pages to learn from
        dictionary = zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES] or b"WARC/1.1").as_bytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.zst"
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        records, batch = 0, first
        with system.open_output_stream(f"{base}/{name}", compression=None) as file:
            file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            while batch is not None:
                for page_id, url, payload, refers_to in batch.itertuples(index=False):
                    file.write(compressor.compress(record(page_id, url, payload, refers_to, date)))
                records += len(batch)
                batch = next(batches, None)
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})

    same = (F.col("id") == F.col("known")) & (F.sha1("payload") == F.col("known_print"))
    joined = rows.join(revisits, same, "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")), "url", "payload", F.col("refers_to").cast("string")
    )
    return stored(joined.mapInPandas(write, "path string, records long"), "warc")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of all archives in column ``path``, each read by one task."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, name = file_system(path)
                with system.open_input_stream(name, compression=None) as file:
                    rows, size = [], 0
                    for found in read_records(file):
                        size += len(found["payload"] or b"")
                        rows.append(found if with_payload else found | {"payload": None})
                        if size > READ_BYTES:
                            yield table(rows)
                            rows, size = [], 0
                    yield table(rows)

    def table(rows: list[dict]) -> pd.DataFrame:
        columns = [x.split()[0] for x in RECORD_SCHEMA.split(",")]
        return pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})

    files = archives.select("path")
    return files.repartition(max(1, files.count()), "path").mapInPandas(read, RECORD_SCHEMA)
