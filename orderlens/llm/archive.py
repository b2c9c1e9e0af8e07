"""Web pages as WARC archives with an index, and ranged reads of chosen records.

Every record is a gzip member of its own, so it can be read alone. While the
archives are written, an index row per record notes its file, offset, length,
URL and digest. Readers start from that index: the rows they choose are sorted
by place, neighbouring byte ranges are fetched together, and nothing else of
the archives is read. Files are opened with pyarrow's file systems, so the
folder may be a local or shared path or an object store's URI.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAP = b"\r\n\r\n"
INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def write_archives(pages: DataFrame, folder: str, *, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``; return the index.

    Of rows with equal payloads (the html in UTF-8, NULL being empty) the one
    with the smallest page_id is a response; the others become revisit records
    that point to it and hold no payload. Rows repeated under one page_id are
    responses alike; a NULL page_id is a response only if no row with an id has
    its payload. ``folder`` must be shared by all executors. The index is
    stored beside the archives; files of failed task attempts are in no index.
    """
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "sha1", F.unhex(F.sha1(F.encode("html", "utf-8"))))
    copied = (hashed.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("sha1", "first"))
    original = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = hashed.join(copied, "sha1", "left").select("page_id", "url", "html", "sha1", original.alias("original"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        out, offset = None, 0
        for batch in batches:
            index = []
            for page_id, url, html, sha1, first in batch.itertuples(index=False, name=None):
                digest = base64.b32encode(sha1).decode()
                revisit = not pd.isna(first)
                member = gzip.compress(_record(page_id, url, html.encode("utf-8"), digest,
                                               int(first) if revisit else None, date), 4, mtime=0)
                if out is None:
                    files.create_dir(f"{root}/archives", recursive=True)
                    out = files.open_output_stream(f"{root}/archives/{name}", compression=None)
                out.write(member)
                index.append((page_id, url, digest, "revisit" if revisit else "response", name, offset, len(member)))
                offset += len(member)
            if index:
                yield pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")]).astype({"page_id": "Int64"})
        if out is not None:
            out.close()

    rows.mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, *, block_bytes: int = 8 << 20, gap_bytes: int = 1 << 16,
                 range_bytes: int = 8 << 20) -> DataFrame:
    """Read the records that ``index`` rows name.

    The rows are dealt by file and block of ``block_bytes``, eight blocks to a
    task but at least a task per core, and sorted by offset; ranges up to ``gap_bytes`` apart are fetched in one read of at most
    ``range_bytes`` (or one record). Returns page_id, url, record_type,
    refers_to, payload_bytes, payload_digest and payload. For revisits, which
    have no payload, size and digest are those of the full payload. A response
    whose payload does not match its digest raises an error.
    """
    # Adaptive execution would size the tasks by the index, which is tiny beside the records it points to.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, math.ceil(size / block_bytes / 8))
    placed = (index.select("page_id", "file", "offset", "length")
              .withColumn("block", F.floor(F.col("offset") / block_bytes))
              .repartition(tasks, "file", "block").sortWithinPartitions("file", "offset").drop("block"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, rows in batch.groupby("file", sort=False):
                with files.open_input_file(f"{root}/archives/{name}") as source:
                    for run in _runs(list(zip(rows.offset, rows.length, strict=True)), gap_bytes, range_bytes):
                        start = run[0][0]
                        data = source.read_at(max(o + n for o, n in run) - start, start)
                        records = [_parse(gzip.decompress(data[o - start:o - start + n])) for o, n in run]
                        yield pd.DataFrame(records, columns=[c.split()[0] for c in RECORDS.split(", ")]).astype(
                            {"page_id": "Int64", "refers_to": "Int64"})

    return placed.mapInPandas(read, RECORDS)


def _runs(places: list[tuple[int, int]], gap: int, most: int) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) places that one read should fetch."""
    run: list[tuple[int, int]] = []
    for offset, length in places:
        if run and (offset - sum(run[-1]) > gap or offset + length - run[0][0] > most):
            yield run
            run = []
        run.append((offset, length))
    if run:
        yield run


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}").encode() + GAP
    block = http if first is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
             f"WARC-Record-ID: {_page_uri(page_id)}", f"WARC-Date: {date}"]
    if isinstance(url, str):
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if first is not None:
        lines += [f"WARC-Refers-To: {_page_uri(first)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + GAP + block + GAP


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def _parse(record: bytes) -> tuple:
    head, rest = record.split(GAP, 1)
    warc = _headers(head)
    http, payload = rest[:int(warc["Content-Length"])].split(GAP, 1)
    digest, page_id = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Record-ID"][10:-1]
    first = warc.get("WARC-Refers-To")
    size = int(_headers(http)["Content-Length"])
    if first is None and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"record of page {page_id} is damaged")
    return (int(page_id) if page_id else None, warc.get("WARC-Target-URI"), warc["WARC-Type"],
            int(first[10:-1]) if first else None, size, digest, payload if first is None else None)
