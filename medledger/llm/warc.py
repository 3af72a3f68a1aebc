"""Web archives whose records can be read one by one.

Pages are written as WARC files compressed as one gzip stream each, as many
crawlers leave them.  Such a file can only be read from its start.  The
normaliser inflates a file once, as a stream, writes every record as a gzip
member of its own, and puts an index of offsets beside the file, so that later
jobs fetch single records.

Files are opened through ``pyarrow.fs``, which takes ``file:``, ``hdfs:``,
``s3:`` and ``gs:`` addresses.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.session import run_dir

#: Payloads below this size are stored again rather than referred to.
LEAST_SHARED = 1000
NEWLINE = "\r\n"
CHUNK = 1 << 20


def records(pages: DataFrame) -> DataFrame:
    """One WARC record a page as text, without the blank lines that end it.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one
    with the largest id is a response and the others are revisits of it.  A NULL
    html is an empty payload.
    """
    page = pages.select(F.col("page_id").cast("string").alias("id"), F.col("page_id").alias("key"),
                        F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    shared = (page.where(F.col("size") >= LEAST_SHARED).groupBy("digest", "size")
              .agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    page = page.join(shared, ["digest", "size"], "left").withColumn(
        "revisit", F.coalesce(F.col("key") != F.col("first"), F.lit(False)))

    def lines(*parts: object) -> F.Column:
        return F.concat(*[p if isinstance(p, F.Column) else F.lit(p) for p in parts])

    http = lines(f"HTTP/1.1 200 OK{NEWLINE}Content-Type: text/html; charset=utf-8{NEWLINE}Content-Length: ",
                 F.col("size").cast("string"), NEWLINE * 2)
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "html"))
    refers = F.when(F.col("revisit"), lines("WARC-Refers-To: <urn:page:", F.col("first").cast("string"), f">{NEWLINE}"
                                            f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                            f"{NEWLINE}")).otherwise("")
    return page.withColumn("block", block).select(lines(
        f"WARC/1.1{NEWLINE}WARC-Type: ", F.when(F.col("revisit"), "revisit").otherwise("response"),
        f"{NEWLINE}WARC-Record-ID: <urn:page:", F.coalesce("id", F.lit("")), f">{NEWLINE}WARC-Target-URI: ",
        F.regexp_replace("url", r"[\r\n]", " "), f"{NEWLINE}WARC-Payload-Digest: sha1:", F.col("digest"), NEWLINE, refers,
        f"Content-Type: application/http; msgtype=response{NEWLINE}Content-Length: ",
        F.octet_length("block").cast("string"), NEWLINE * 2, F.col("block")).alias("value"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """The pages' records as ``.gz`` files in a new folder, each one gzip stream."""
    records(pages).write.option("lineSep", NEWLINE * 2).option("compression", "gzip").text(folder)


def files(spark: SparkSession, folder: str, ending: str) -> DataFrame:
    """(path) of the files of a folder, found by Spark; contents are not read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", f"*{ending}").load(folder).select("path")


def opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else path.replace("file:/", "file:///", 1))


def inflated(source: pa.NativeFile) -> Iterator[bytes]:
    """The bytes inside a gzip file of one or more members, piece by piece."""
    member = zlib.decompressobj(31)
    while data := source.read(CHUNK):
        while data:
            if member.eof:
                member = zlib.decompressobj(31)
            yield member.decompress(data, CHUNK)
            while member.unconsumed_tail:
                yield member.decompress(member.unconsumed_tail, CHUNK)
            data = member.unused_data
    if not member.eof:
        raise EOFError("the gzip stream ends early")


def split_records(stream: Iterator[bytes]) -> Iterator[bytes]:
    """The WARC records of a byte stream; only the current one is held."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            data = next(stream, None)
            if data is None:
                return False
            held.extend(data)
        return True

    while fill(1):
        searched = 0
        while (head := held.find(b"\r\n\r\n", searched)) < 0:
            searched = max(0, len(held) - 3)
            if not fill(len(held) + 1):
                raise EOFError("a record's header ends early")
        size = head + 4 + int(headers(bytes(held[:head]))["content-length"]) + 4
        if not fill(size):
            raise EOFError("a record ends early")
        yield bytes(held[:size])
        del held[:size]


def headers(head: bytes) -> dict[str, str]:
    """The named fields of a header, names in lower case."""
    pairs = (line.split(":", 1) for line in head.decode().split(NEWLINE)[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every archive of a folder with one gzip member a record; (archive, index, records) of each.

    The index is a file of JSON lines with each record's offset, length and id.
    An archive gets its name only when it is whole, so a repeated task does no harm.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, inner = opened(path)
            out, folder = opened(target)
            out.create_dir(folder, recursive=True)
            name = f"{folder}/{inner.rsplit('/', 1)[-1].split('.')[0]}"
            draft, offset, count = f"{name}.{uuid.uuid4().hex}", 0, 0
            with (store.open_input_stream(inner, compression=None) as stream,
                  out.open_output_stream(f"{draft}.warc", compression=None) as archive,
                  out.open_output_stream(f"{draft}.index", compression=None) as index):
                for record in split_records(inflated(stream)):
                    member = gzip.compress(record, 6, mtime=0)
                    archive.write(member)
                    entry = {"offset": offset, "length": len(member),
                             "id": headers(record[:record.index(b"\r\n\r\n")])["warc-record-id"]}
                    index.write(f"{json.dumps(entry)}\n".encode())
                    offset, count = offset + len(member), count + 1
            out.move(f"{draft}.index", f"{name}.warc.gz.index")
            out.move(f"{draft}.warc", f"{name}.warc.gz")
            yield pa.RecordBatch.from_pydict({"archive": [f"{target}/{name.rsplit('/', 1)[-1]}.warc.gz"], "records": [count]})

    return files(spark, source, ".gz").mapInArrow(work, "archive string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row a record of normalised archives, fetched member by member through their indexes.

    Columns: ``id``, ``record_type``, ``url``, ``payload`` (NULL for revisits),
    ``payload_bytes``, ``payload_digest`` and ``refers_to``.
    """
    schema = ("id string, record_type string, url string, payload binary, payload_bytes long, payload_digest string, "
              "refers_to string")
    names = [part.split()[0] for part in schema.split(", ")]

    def row(record: bytes) -> dict:
        head, _, block = record[:-4].partition(b"\r\n\r\n")
        http, _, payload = block.partition(b"\r\n\r\n")
        known, revisit = headers(head), headers(head)["warc-type"] == "revisit"
        digest = known["warc-payload-digest"].removeprefix("sha1:")
        if not revisit and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in {known['warc-record-id']}")
        size = int(headers(http)["content-length"]) if revisit else len(payload)
        page = lambda name: known[name][len("<urn:page:"):-1] or None if name in known else None
        return dict(zip(names, (page("warc-record-id"), known["warc-type"], known["warc-target-uri"],
                                None if revisit else payload, size, digest, page("warc-refers-to")), strict=True))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string())
                           for n in names])
        for path in (p for batch in batches for p in batch.column("archive").to_pylist()):
            store, inner = opened(path)
            rows, held = [], 0
            with store.open_input_file(inner) as archive, store.open_input_stream(f"{inner}.index") as index:
                for entry in map(json.loads, index.read().splitlines()):
                    archive.seek(entry["offset"])
                    rows.append(row(gzip.decompress(archive.read(entry["length"]))))
                    held += len(rows[-1]["payload"] or b"")
                    if held > 8 * CHUNK or len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return archives.select("archive").mapInArrow(work, schema)


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, normalise the archives, and read every record back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    kind = pages.schema["page_id"].dataType
    place = run_dir(spark, "warc")
    write_archives(pages, f"{place}/crawl")
    normalise(spark, f"{place}/crawl", f"{place}/records").write.parquet(f"{place}/archives")
    archives = spark.read.parquet(f"{place}/archives")
    back = read_archives(archives.repartition(max(1, archives.count())))
    return back.select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast(kind).alias("refers_to"))
