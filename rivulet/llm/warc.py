"""Web archives with a two-level capture index.

Pages are sorted by their address with the host reversed, so that a site's pages
lie together, and each task writes its share as one archive of separately
compressed records. Beside it goes an index in two levels: the sorted lines of
all captures in compressed blocks, and a sparse directory with the first key and
the place of each block. To find an address, search the directory by halves,
read one block, and read the record's bytes; nothing else is touched.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import mark_listed, split_common, written
from rivulet.session import run_folder
from rivulet.sources.tables import read_table

#: Payloads below so many bytes are stored each time.
LEAST_REVISIT = 1000
BLOCK_LINES = 1000
LEVEL = 4
_DIRECTORY = "first_key string, archive string, index string, offset long, size long, lines long"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def capture_key(url: F.Column) -> F.Column:
    """An address as an index key: host parts from the last to the first, then the path, without the scheme."""
    text = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(text, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_extract(text, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _record(row: dict) -> bytes:
    """One record: a response with its payload, or a revisit that names the response."""
    body = row["payload"] or b""
    head = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(row["url"] or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "X-Payload-Length": row["payload_bytes"],
    }
    if row["record_type"] == "revisit":
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": f"<urn:page:{row['refers_to']}>"}
    head |= {"Content-Type": "text/html", "Content-Length": len(body)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def _store(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder that every task can reach, and the folder's path there."""
    return pafs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")


def _packed(data: bytes) -> bytes:
    pack = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def _read_at(source: pa.NativeFile, offset: int, size: int) -> bytes:
    source.seek(offset)
    return zlib.decompress(source.read(size), 31)


def parse_record(data: bytes) -> dict:
    """Head and payload of one record; the digest is computed from a response's payload itself."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])]
    number = lambda name: None if fields.get(name, "<urn:page:None>") == "<urn:page:None>" else int(fields[name][10:-1])
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest(), "payload": payload,
    }


def with_record_types(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """Add payload, payload_bytes, digest, record_type and refers_to to (page_id, url, html).

    Of equal payloads of at least ``least`` bytes, the page with the largest id
    is the response and the others revisit it, without a payload of their own. A null html is an empty payload.
    Rows that repeat the largest id are responses too; a payload that only pages
    without an id have is a response each time.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    groups = rows.where(F.col("payload_bytes") >= least).groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("n"))
    common, rare = split_common(written(groups.where("n > 1 and newest is not null"), "shared-payloads"), "n")
    # Few payloads are shuffled here: common ones are looked up, and most others are in neither table.
    rows = rows.join(F.broadcast(common.drop("n")), "digest", "left").withColumn("hash", F.xxhash64("digest"))
    rows = mark_listed(rows, rare.withColumn("hash", F.xxhash64("digest")), "hash").drop("hash")
    asked = rows.where("listed").drop("newest").join(rare.drop("n"), "digest", "left")
    revisit = F.col("newest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("newest"))
    return rows.where("not listed").unionByName(asked).select(
        "page_id", "url", F.when(~revisit, F.col("payload")).alias("payload"), "payload_bytes", "digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.when(revisit, F.col("newest")).alias("refers_to"))


def write_archives(records: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Write archives and index blocks below ``folder``; returns the block directory, itself a written table.

    ``records`` comes from ``with_record_types``. A task that is run again
    writes new files, and the directory names only those of the run that counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _store(folder)
        system.create_dir(root, recursive=True)
        name, blocks, lines, size, at = uuid.uuid4().hex, [], [], 0, 0
        archive, index = f"{name}.warc.gz", f"{name}.cdx.gz"

        def close_block() -> None:
            nonlocal at, lines
            packed = _packed("\n".join(map(json.dumps, lines)).encode())
            cdx.write(packed)
            blocks.append((lines[0][0], archive, index, at, len(packed), len(lines)))
            at, lines = at + len(packed), []

        with system.open_output_stream(f"{root}/{archive}", compression=None) as warc, \
                system.open_output_stream(f"{root}/{index}", compression=None) as cdx:
            for batch in batches:
                for nth in range(batch.num_rows):
                    row = batch.slice(nth, 1).to_pylist()[0]
                    packed = _packed(_record(row))
                    warc.write(packed)
                    lines.append((row["key"], [size, len(packed)]))
                    size += len(packed)
                    if len(lines) == block_lines:
                        close_block()
            if lines:
                close_block()
        yield pa.RecordBatch.from_arrays(
            [pa.array([b[i] for b in blocks], t) for i, t in enumerate([pa.string()] * 3 + [pa.int64()] * 3)],
            ["first_key", "archive", "index", "offset", "size", "lines"])

    keyed = records.withColumn("key", capture_key(F.col("url")))
    return written(keyed.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(run, _DIRECTORY), "directory")


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """Read every record through the index: blocks are spread over tasks, each reads its own ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _store(folder)
        for batch in batches:
            for block in batch.to_pylist():
                with system.open_input_file(f"{root}/{block['index']}") as cdx, system.open_input_file(f"{root}/{block['archive']}") as warc:
                    places = [place for _, place in _lines(_read_at(cdx, block["offset"], block["size"]))]
                    found = [{n: x for n, x in parse_record(_read_at(warc, *place)).items() if n != "payload"} for place in places]
                names = [field.split()[0] for field in _RECORD.split(", ")]
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], t) for n, t in zip(names, kinds, strict=True)], names)

    tasks = directory.sparkSession.sparkContext.defaultParallelism * 4
    return directory.repartition(tasks, "index", "offset").mapInArrow(run, _RECORD)


def _lines(block: bytes) -> list[tuple[str, list[int]]]:
    """(key, [offset, size]) of each capture; keys sort by code point, as Spark sorts them by UTF-8 bytes."""
    return [tuple(json.loads(line)) for line in block.decode().split("\n")]


class Captures:
    """Finds single addresses: the sparse directory is held in memory, one line for every thousand captures."""

    def __init__(self, directory: DataFrame, folder: str):
        self.blocks = sorted((tuple(r) for r in directory.collect()))
        self.firsts = [b[0] for b in self.blocks]
        self.system, self.root = _store(folder)

    def find(self, key: str) -> list[dict]:
        """Every record under an index key, as ``capture_key`` makes it."""
        found = []
        at = max(bisect.bisect_left(self.firsts, key) - 1, 0)
        while at < len(self.blocks) and self.firsts[at] <= key:
            _, archive, index, offset, size, _ = self.blocks[at]
            with self.system.open_input_file(f"{self.root}/{index}") as cdx:
                lines = _lines(_read_at(cdx, offset, size))
            start = bisect.bisect_left(lines, (key,))
            with self.system.open_input_file(f"{self.root}/{archive}") as warc:
                while start < len(lines) and lines[start][0] == key:
                    found.append(parse_record(_read_at(warc, *lines[start][1])))
                    start += 1
            at += 1
        return found


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and report what reading them back through the index finds."""
    target = run_folder(spark, "archives")
    return read_archives(write_archives(with_record_types(read_table(spark, folder, "pages")), target), target)
