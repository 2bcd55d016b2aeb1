"""Write web pages to WARC archives, split archives gzipped in one stream into records, and read records by offset."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowforge.llm.storage import stored
from flowforge.session import run_dir, ship_package

CHUNK = 1 << 20
ARCHIVE_BYTES = 256 << 20  # of records in one archive
SHORTEST_REVISIT = 100
INDEX = "path string, offset long, length long, record_id string, record_type string, uri string"
GZIP = 16 + zlib.MAX_WBITS


def _open(path: str, write: bool = False):
    store, name = fs.FileSystem.from_uri(path)
    if not write:
        return store.open_input_file(name)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)


def _uri(key) -> str:
    return f"<urn:page:{'' if key is None else quote(str(key))}>"


def record(key, url: str | None, payload: bytes, digest: str, refers_to, revisit: bool, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or for a revisit only the response's headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _uri(key)), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if url:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if revisit:
        fields += [("WARC-Refers-To", _uri(refers_to)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _write(folder: str, date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, size = None, 0
    for batch in batches:
        for row in range(batch.num_rows):
            key, url, payload, digest, refers_to, revisit = (column[row].as_py() for column in batch.columns)
            if out is None:
                path, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                out, press = _open(path, write=True), zlib.compressobj(1, zlib.DEFLATED, GZIP)
            made = record(key, url, payload, digest, refers_to, revisit, date)
            out.write(press.compress(made))
            size += len(made)
            if size >= ARCHIVE_BYTES:
                out.write(press.flush())
                out.close()
                out = None
                yield pa.RecordBatch.from_pydict({"path": [path]})
    if out is not None:
        out.write(press.flush())
        out.close()
        yield pa.RecordBatch.from_pydict({"path": [path]})


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write every row of ``pages`` as a record; returns the ``path`` of each archive, gzipped as one stream.

    Of records with equal payloads of at least 100 bytes the one with the smallest id holds the
    payload; the others are revisits that refer to it. A missing page has an empty payload.
    Repeated rows that share the smallest id all hold it. Archives of failed attempts aren't listed.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    long = F.length("payload") >= SHORTEST_REVISIT
    shared = stored(rows.where(long).groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
                    .where("n > 1 AND first_id IS NOT NULL").select("digest", "first_id"), "shared-payloads")
    revisit = F.coalesce(~F.col("id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull(), F.lit(False))
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(rows.join(shared, "digest", "left").select("id", "url", "payload", "digest", "first_id", revisit)
                  .mapInArrow(partial(_write, folder, date), "path string"), "archives")


class _Inflated:
    """A gzip stream of one or more members, inflated as it is read."""

    def __init__(self, source):
        self.source, self.gzip, self.held, self.rest = source, zlib.decompressobj(GZIP), bytearray(), b""

    def fill(self) -> bool:
        packed = self.rest or self.source.read(CHUNK)
        if not packed:
            return False
        if self.gzip.eof:
            self.gzip = zlib.decompressobj(GZIP)
        self.held += self.gzip.decompress(packed, CHUNK)
        self.rest = self.gzip.unused_data if self.gzip.eof else self.gzip.unconsumed_tail
        return True

    def head(self) -> bytes | None:
        """The next record's header, with the empty line after it; None at the end."""
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self.fill():
                if self.held.strip():
                    raise ValueError("the archive ends inside a record's header")
                return None
        head = bytes(self.held[:end + 4])
        del self.held[:end + 4]
        return head

    def body(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.held and not self.fill():
                raise ValueError("the archive ends inside a record")
            part = bytes(self.held[:size])
            del self.held[:size]
            size -= len(part)
            if part:
                yield part


def fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if v}


def split_archive(path: str, target: str) -> Iterator[tuple]:
    """Inflate ``path`` once and write each record to ``target`` as a gzip member of its own.

    Yields ``(target, offset, length, record id, type, uri)`` and writes the same beside the
    archive, as tab-separated text in ``<target>.index``.
    """
    offset = 0
    with _open(path) as source, _open(target, write=True) as out, _open(f"{target}.index", write=True) as index:
        stream = _Inflated(source)
        while (head := stream.head()) is not None:
            named, press, start = fields(head), zlib.compressobj(6, zlib.DEFLATED, GZIP), offset
            size = int(named["content-length"]) + 4  # two line ends follow the block
            offset += out.write(press.compress(head))
            for part in stream.body(size):
                offset += out.write(press.compress(part))
            offset += out.write(press.flush())
            row = (target, start, offset - start, named.get("warc-record-id"), named.get("warc-type"),
                   named.get("warc-target-uri"))
            index.write(("\t".join("" if x is None else str(x) for x in row[1:]) + "\n").encode())
            yield row


def _split(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in INDEX.split(", ")]
    pack = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64() if n in ("offset", "length") else pa.string()) for n, c in zip(names, zip(*rows))], names)
    for batch in batches:
        for path in batch.column(0).to_pylist():
            rows = []
            for row in split_archive(path, f"{folder}/{uuid.uuid4().hex}.warc.gz"):
                rows.append(row)
                if len(rows) == 4096:
                    yield pack(rows)
                    rows = []
            if rows:
                yield pack(rows)


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives so that each record can be read alone; returns the offset index of all records.

    ``archives`` has the ``path`` of each archive, whole or already split. One task inflates one
    archive, once and in pieces of bounded size.
    """
    ship_package(archives.sparkSession)
    spread = archives.select("path").repartition(max(1, archives.count()))
    return stored(spread.mapInArrow(partial(_split, folder), INDEX), "archive-index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, source = None, None
    for batch in batches:
        rows = []
        for at, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if at != path:
                path, source = at, _open(at)
            source.seek(offset)
            head, _, rest = zlib.decompress(source.read(length), GZIP).partition(b"\r\n\r\n")
            named = fields(head)
            http, _, payload = rest[:int(named["content-length"])].partition(b"\r\n\r\n")
            revisit = named["warc-type"] == "revisit"
            rows.append((named["warc-record-id"], named["warc-type"], named.get("warc-refers-to"),
                         int(fields(http)["content-length"]) if revisit else len(payload),
                         named["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
                         None if revisit else payload))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, [pa.string()] * 3 + [pa.int64(), pa.string(), pa.binary()])],
            ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])


def read_records(index: DataFrame) -> DataFrame:
    """``record_id, record_type, refers_to, payload_bytes, payload_digest, payload`` of every indexed record.

    Each record is read by its offset. Size and digest are those of the full payload, for revisits too, whose
    payload is missing here.
    """
    ship_package(index.sparkSession)
    return index.select("path", "offset", "length").mapInArrow(
        _read, "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary")


def page_key(uri: str, id_type: str) -> Column:
    """The page's id from its record's URI."""
    return F.nullif(F.url_decode(F.regexp_extract(uri, r"^<urn:page:(.*)>$", 1)), F.lit("")).cast(id_type)


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write ``pages`` to archives in the shared folder, split them into records, and read every record back.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``, a row per page.
    """
    folder = run_dir(pages.sparkSession, "warc")
    folder = folder if "://" in folder or not folder.startswith("file:") else "file://" + folder[5:]
    index = normalise(write_archives(pages, f"{folder}/streams", id_col, url_col, html_col), f"{folder}/records")
    kind = pages.schema[id_col].dataType.simpleString()
    return read_records(index).select(page_key("record_id", kind).alias("page_id"), "payload_bytes", "payload_digest",
                                      "record_type", page_key("refers_to", kind).alias("refers_to"))
