"""WARC archives with a two-level capture index.

Pages become WARC records, one gzip member each. The index holds one line per
record, sorted by reversed-host URL key, in compressed blocks of a few
thousand lines; a sparse directory holds each block's first and last key. A
lookup finds its blocks by binary search in the directory and reads only
those, then only the byte ranges of the records they name.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.columns import map_batches, quoted
from payscope.llm.storage import open_folder, stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 1 << 30
BLOCK_LINES = 3000
READ_BYTES = 1 << 23

CAPTURE = "key string, record_id string, kind string, file string, offset long, length long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
          "payload_bytes long, payload binary")


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels reversed, then path and query, such as ``com,example)/a?b=1``.

    Scheme, user, port and fragment are left out and the host is in lower
    case, so captures of one site lie together. A null URL has an empty key.
    """
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.lower(F.regexp_extract(rest, "^(?:[^/?@]*@)?([^/?:]*)", 1))
    tail = F.regexp_extract(rest, "^[^/?]*(.*)$", 1)
    return F.when(url.isNull(), "").otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"), tail))


def _uri(text: str) -> str:
    """A URL as it may stand in a header: no white space or control characters."""
    return quote(text, safe="!#$%&'()*+,/:;=?@[]~")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, digest: str,
                 date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit that keeps the page's HTTP head but not its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {_uri(url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """The fields of ``RECORD`` from one record; a response's payload is checked against its digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    if whole and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def number(name: str) -> int | None:
        found = fields.get(name, "<urn:page:none>")[10:-1]
        return None if found == "none" else int(found)

    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_digest": digest, "payload_bytes": length,
            "payload": payload if whole else None}


def write_archive(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url",
                  payload: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Write one WARC record per row to ``folder`` and return the captures (``CAPTURE``).

    A null payload is empty. Of rows with equal payloads of at least
    ``least_bytes`` bytes, the one with the largest ``key`` is the response
    and the others revisit it; if several rows have that key, each is a
    response. Rows without a key revisit one that has a key. A task that is
    run again writes new files; the captures name only those that count.
    """
    body = F.coalesce(F.col(quoted(payload)), F.lit("")).cast("binary")
    rows = pages.select(F.col(quoted(key)).cast("long").alias("id"), F.col(quoted(url)).alias("url"), body.alias("payload"),
                        F.sha1(body).alias("digest"), url_key(F.col(quoted(url))).alias("key"))
    repeated = stored(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                      .agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("first"))
                      .where((F.col("n") > 1) & F.col("first").isNotNull()).select("digest", "first"), f"{folder}/repeated")
    rows = rows.join(repeated, "digest", "left").select(
        "id", "url", "payload", "digest", "key",
        F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                made = []
                for i, u, p, digest, k, refers_to in zip(*[c.to_pylist() if c.type != pa.binary() else c for c in batch.columns]):
                    if out is None or offset >= FILE_BYTES:
                        if out:
                            out.close()
                        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{path}/{name}", compression=None)
                    pack = zlib.compressobj(3, wbits=31)
                    raw = pack.compress(record_bytes(i, u, p.as_py(), refers_to, digest, date)) + pack.flush()
                    out.write(raw)
                    made.append((k, "" if i is None else str(i), "response" if refers_to is None else "revisit", name, offset, len(raw)))
                    offset += len(raw)
                if made:
                    names = [c.split()[0] for c in CAPTURE.split(", ")]
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*made)))))
        finally:
            if out:
                out.close()

    return stored(rows.transform(map_batches, write, CAPTURE), f"{folder}/captures")


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Sort captures by URL key into compressed blocks and return the block directory.

    One directory row per block: ``file``, ``first``, ``last`` (keys),
    ``offset``, ``length``. Blocks of one key may span tasks, so a URL
    captured very often is no burden on one of them.
    """
    order = ["key", "file", "offset"]

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name = f"index-{uuid.uuid4().hex}.gz"
        lines: list[dict] = []
        blocks, offset, out = [], 0, None

        def flush() -> None:
            nonlocal out, offset
            out = out or system.open_output_stream(f"{path}/{name}", compression=None)
            raw = gzip.compress("\n".join(json.dumps(x, ensure_ascii=False) for x in lines).encode(), 5)
            out.write(raw)
            blocks.append({"file": name, "first": lines[0]["key"], "last": lines[-1]["key"], "offset": offset, "length": len(raw)})
            offset += len(raw)
            lines.clear()

        for batch in batches:
            for line in batch.to_pylist():
                lines.append(line)
                if len(lines) == block_lines:
                    flush()
        if lines:
            flush()
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist(blocks)

    blocks = (captures.repartitionByRange(*order).sortWithinPartitions(*order)
              .transform(map_batches, write, "file string, first string, last string, offset long, length long"))
    return stored(blocks, f"{folder}/directory")


def lookup(index: DataFrame, folder: str, keys: DataFrame) -> DataFrame:
    """Captures of all URL keys in the column ``key`` of ``keys``, each key once.

    ``index`` is the block directory. Keys go to the index files whose range
    they fall in (one row per file is all that reaches the driver); there each
    key finds its blocks by binary search, and neighbouring keys share a read.
    """
    files = sorted((r["first"], r["last"], r["file"]) for r in
                   index.groupBy("file").agg(F.min("first").alias("first"), F.max("last").alias("last")).collect())
    lasts = [last for _, last, _ in files]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[str, str]] = []
            for key in batch.column(0).to_pylist():
                i = bisect_left(lasts, key)
                while i < len(files) and files[i][0] <= key:
                    found.append((files[i][2], key))
                    i += 1
            yield pa.RecordBatch.from_pydict({"file": pa.array([f for f, _ in found], pa.string()),
                                              "key": pa.array([k for _, k in found], pa.string())})

    wanted = keys.select("key").where(F.col("key").isNotNull()).distinct().transform(map_batches, assign, "file string, key string")
    directory = index.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("first", "last", "offset", "length"))).alias("blocks"))
    groups = wanted.groupBy("file", F.pmod(F.xxhash64("key"), F.lit(8)).alias("part")).agg(F.sort_array(F.collect_list("key")).alias("keys"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for row in range(batch.num_rows):
                name, keys_here, blocks = (batch.column(i)[row].as_py() for i in range(3))
                ends = [b["last"] for b in blocks]
                need: dict[int, set[str]] = {}
                for key in keys_here:
                    i = bisect_left(ends, key)
                    while i < len(blocks) and blocks[i]["first"] <= key:
                        need.setdefault(i, set()).add(key)
                        i += 1
                with system.open_input_file(f"{path}/{name}") as f:
                    for i, asked in sorted(need.items()):
                        f.seek(blocks[i]["offset"])
                        lines = map(json.loads, gzip.decompress(f.read(blocks[i]["length"])).decode().split("\n"))
                        if hits := [x for x in lines if x["key"] in asked]:
                            yield pa.RecordBatch.from_pylist(hits)

    return groups.join(directory, "file").select("file", "keys", "blocks").transform(map_batches, read, CAPTURE)


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records (``RECORD``) that captures name, by range reads; neighbouring ranges are read together.

    Without ``payloads`` that column is null, though payloads are still read and checked.
    """
    order = ["file", "offset"]
    names = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        f, opened = None, ""
        for batch in batches:
            rows = list(zip(*[c.to_pylist() for c in batch.columns]))
            start = 0
            while start < len(rows):
                name, first, _ = rows[start]
                end = start + 1
                while end < len(rows) and rows[end][0] == name and rows[end][1] + rows[end][2] - first <= READ_BYTES:
                    end += 1
                if name != opened:
                    if f:
                        f.close()
                    f, opened = system.open_input_file(f"{path}/{name}"), name
                f.seek(first)
                raw = f.read(rows[end - 1][1] + rows[end - 1][2] - first)
                found = [parse_record(gzip.decompress(raw[o - first:o - first + n])) for _, o, n in rows[start:end]]
                if not payloads:
                    found = [x | {"payload": None} for x in found]
                yield pa.RecordBatch.from_pydict({n: pa.array([x[n] for x in found], t) for n, t in zip(names, (
                    pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()))})
                start = end
        if f:
            f.close()

    return (captures.select("file", "offset", "length").repartitionByRange(*order).sortWithinPartitions(*order)
            .transform(map_batches, read, RECORD))
