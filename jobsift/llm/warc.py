"""Web archives with a two-level capture index.

Pages are written as gzipped WARC records; a payload that an earlier page has
already is written as a revisit record without the payload.  The captures are
sorted by the page's address with the host reversed (``com,example)/path``) and
kept as compressed blocks of lines.  A directory with one row per block, itself
sorted, leads from an address to its block and from there to the byte range of
the record, so a lookup reads one block and one record.  A short list of the
directory's files with their first and last keys tells which of them to open.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.session import new_output_dir, saved

#: Payloads of fewer bytes are always written in full.
REVISIT_BYTES = 100
#: Lines of a compressed index block.
BLOCK_LINES = 1000

_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*"
_CAPTURES = "entry string, path string, offset long, length long"
_DIRECTORY = "first string, last string, path string, offset long, length long"
_RECORD = ("page_id {}, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to {}, payload binary")


def entry_key(url: Column, page_id: Column) -> Column:
    """The sort key of a capture: reversed host, path, then the page's id.  An
    address without a host sorts by its text, a null one as the empty text.  A null
    id sorts before all others."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, _AUTHORITY, 1))
    key = F.when(host == "", url).otherwise(F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(url, _AUTHORITY, "")))
    number = F.coalesce(F.concat(F.lit("="), page_id.cast("string")), F.lit(""))
    return F.concat_ws(" ", F.regexp_replace(key, r"\s", "%20"), F.regexp_replace(number, r"\s", "%20"))


def _record(page: dict) -> bytes:
    """One gzipped record: WARC headers, HTTP headers and, in a response, the
    payload.  The HTTP headers of a revisit are those of the full response."""
    payload = page["html"] or b""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = [("WARC-Type", "revisit" if revisit else "response"),
            ("WARC-Record-ID", f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>"),
            ("WARC-Target-URI", " ".join((page["url"] or "").split())),
            ("WARC-Payload-Digest", f"sha256:{page['digest']}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))]
    if revisit:
        head += [("WARC-Refers-To", f"<urn:page:{page['refers_to']}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", 5, mtime=0)


def _headers(data: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in data.decode().split("\r\n")[1:] if ": " in line)


def parse_record(data: bytes) -> dict:
    """Read one gzipped record.  The digest of a response is that of the
    payload it holds; a mismatch with its header raises an error."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = warc["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")

    def page(name: str) -> str | None:
        return warc.get(name, "")[len("<urn:page:"):-1] or None

    return {"page_id": page("WARC-Record-ID"), "url": warc.get("WARC-Target-URI"),
            "payload_bytes": int(_headers(http)["Content-Length"]), "payload_digest": digest,
            "record_type": warc["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload": None if revisit else payload}


class _File:
    """A new file in the shared folder, opened when first written to.  A task
    that runs again writes another one; only what its result names is read."""

    def __init__(self, folder: str, kind: str):
        self.path, self.size, self.out = f"{folder}/{uuid.uuid4().hex}.{kind}", 0, None

    def add(self, data: bytes) -> tuple[str, int, int]:
        if self.out is None:
            store, path = fs.FileSystem.from_uri(self.path)
            store.create_dir(path.rpartition("/")[0])
            self.out = store.open_output_stream(path, compression=None)
        self.out.write(data)
        self.size += len(data)
        return self.path, self.size - len(data), len(data)

    def close(self) -> None:
        if self.out:
            self.out.close()


@lru_cache(maxsize=64)
def _open(path: str) -> pa.NativeFile:
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def _read(path: str, offset: int, length: int) -> bytes:
    return _open(path).read_at(length, offset)


def _archiver(folder: str):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = _File(folder, "warc.gz")
        for batch in batches:
            places = [file.add(_record({c: batch.column(c)[i].as_py() for c in batch.schema.names}))
                      for i in range(batch.num_rows)]
            if places:
                yield pa.record_batch([batch.column("entry"), *map(pa.array, zip(*places))],
                                      ["entry", "path", "offset", "length"])
        file.close()
    return write


def _indexer(folder: str, lines: int):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, held, out = _File(folder, "cdx.gz"), [], []

        def block(rows: list[tuple]) -> None:
            text = "\n".join("\t".join(map(str, r)) for r in rows)
            out.append((rows[0][0], rows[-1][0], *file.add(gzip.compress(text.encode(), 5, mtime=0))))

        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            while len(held) >= lines:
                block(held[:lines])
                held = held[lines:]
        if held:
            block(held)
        file.close()
        if out:
            yield pa.record_batch([pa.array(c) for c in zip(*out)], ["first", "last", "path", "offset", "length"])
    return write


def write_archive(pages: DataFrame, least: int = REVISIT_BYTES, lines: int = BLOCK_LINES) -> str:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives with their
    index and return the path of the index's directory.

    Of equal payloads of at least ``least`` bytes the page with the smallest id
    holds the payload.  A null ``html`` is an empty payload.  Repeated rows are
    written as often as they occur.
    """
    folder = new_output_dir(pages.sparkSession, "archive")
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"),
                        entry_key(F.col("url"), F.col("page_id")).alias("entry"))
    # Written first, so that Spark knows its size: a short table is sent to the pages,
    # and beyond that Spark can split the pages of a very common payload.
    firsts = saved(rows.filter(F.octet_length("html") >= least).groupBy("digest")
                   .agg(F.min("page_id").alias("response_id"), F.count(F.lit(1)).alias("n"))
                   .filter("n > 1").drop("n"), "common-payloads")
    revisits = rows.join(firsts, "digest", "left").select(
        "page_id", "url", "html", "digest", "entry",
        F.when(F.col("response_id") != F.col("page_id"), F.col("response_id")).alias("refers_to"))
    spark = pages.sparkSession
    revisits.mapInArrow(_archiver(folder), _CAPTURES).write.parquet(f"{folder}/captures")
    captures = spark.read.schema(_CAPTURES).parquet(f"{folder}/captures")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (captures.repartitionByRange(n, "entry").sortWithinPartitions("entry")
     .mapInArrow(_indexer(folder, lines), _DIRECTORY).write.parquet(f"{folder}/directory"))
    (spark.read.schema(_DIRECTORY).parquet(f"{folder}/directory")
     .groupBy(F.col("_metadata.file_name").alias("name"))
     .agg(F.min("first").alias("first"), F.max("last").alias("last"))
     .coalesce(1).write.parquet(f"{folder}/directory/_files"))
    return f"{folder}/directory"


@lru_cache(maxsize=4)
def _directory_files(path: str) -> pa.Table:
    """The directory's files with their first and last keys, read once per worker."""
    store, inner = fs.FileSystem.from_uri(f"{path}/_files")
    names = [f.path for f in store.get_file_info(fs.FileSelector(inner)) if f.path.endswith(".parquet")]
    empty = pa.table({c: pa.array([], pa.string()) for c in ("name", "first", "last")})
    return pa.concat_tables([empty, *(pq.read_table(n, filesystem=store).cast(empty.schema) for n in names)])


def _directory(path: str, first: str, last: str) -> list[dict]:
    """The directory's rows for the blocks that hold keys from first to last."""
    within = (pc.field("last") >= first) & (pc.field("first") <= last)
    store, inner = fs.FileSystem.from_uri(path)
    names = _directory_files(path).filter(within).column("name").to_pylist()
    blocks = [pq.read_table(f"{inner}/{n}", filesystem=store, filters=within) for n in names]
    return pa.concat_tables(blocks).sort_by([("first", "ascending"), ("last", "ascending")]).to_pylist() \
        if blocks else []


def lookup(requests: DataFrame, directory: str, payload: bool = False) -> DataFrame:
    """Read the records of the requested captures (``url``, ``page_id``).

    Requests are sorted like the index, so a task needs a small stretch of the
    directory and reads each block once.  Requests that the index lacks give no
    row.  Repeated requests count once, and a request gives every capture of its
    address and id.  ``payload`` is null unless asked for, and for revisits.
    """
    kind = requests.schema["page_id"].dataType.simpleString()
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys, lines = None, [], []
        for batch in batches:
            wanted = batch.column("entry").to_pylist()
            if not wanted:
                continue
            blocks = _directory(directory, wanted[0], wanted[-1])
            lasts, out = [b["last"] for b in blocks], []
            for entry in wanted:
                # Captures of one key may fill several blocks.
                for block in islice(blocks, bisect_left(lasts, entry), None):
                    if block["first"] > entry:
                        break
                    if block is not held:
                        held = block
                        text = gzip.decompress(_read(block["path"], block["offset"], block["length"])).decode()
                        lines = [x.split("\t") for x in text.split("\n")]
                        keys = [x[0] for x in lines]
                    for line in lines[bisect_left(keys, entry):bisect_right(keys, entry)]:
                        record = parse_record(_read(line[1], int(line[2]), int(line[3])))
                        out.append([*(record[c] for c in names[:-1]), record["payload"] if payload else None])
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), [
                    pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()])], names)

    n = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = (requests.select(entry_key(F.col("url"), F.col("page_id")).alias("entry")).distinct()
               .repartitionByRange(n, "entry").sortWithinPartitions("entry"))
    return (sorted_.mapInArrow(read, _RECORD.format("string", "string"))
            .withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")}))
