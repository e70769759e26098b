"""Web pages as WARC archives: a deterministic sharded writer, and a reader.

Pages are dealt to shards by ranges of their ids and sorted within. A shard rolls over to a new
file at a set compressed size. Each file is written under a temporary name and renamed when whole,
and a manifest lists the files of the run, so files of lost or repeated tasks are never read.
The same pages always give the same bytes. Of pages with the same large payload, one holds it and
the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.links import small_side
from creditmart.sources.paths import new_work_dir

MANIFEST = "file string, first_id long, last_id long, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, intact boolean"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, given as a path or a URI."""
    return fs.FileSystem.from_uri(uri if re.match(r"[a-z][a-z0-9+.-]*:/", uri) else f"file://{uri}")


def write_archives(
    pages: DataFrame, folder: str, shard_bytes: int = 16 << 20, file_bytes: int = 64 << 20, least_shared: int = 1000, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write a record for every page (page_id, url, html) below `folder`, and return the manifest.

    Payloads are the html in UTF-8, null as empty. Of equal payloads of at least `least_shared` bytes,
    that of the largest page_id is a response record and the others are revisits that refer to it; smaller
    ones are all responses. The manifest is also written to folder/manifest: one row a file. Rows that
    repeat an id are written as often. A null id is written as such and never referred to. No pages give an
    empty manifest.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("size", F.octet_length("html").cast("long")).withColumn("digest", F.sha1("html"))
    shared = rows.where(F.col("size") >= least_shared).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(small_side(shared.select("digest", "holder")), "digest", "left")
    refers = F.when((F.col("size") >= least_shared) & (F.col("holder") != F.col("page_id")), F.col("holder"))
    rows = rows.withColumn("refers_to", refers).withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html"))).drop("holder")

    count, total = pages.agg(F.count("*"), F.sum(F.octet_length("html"))).first()
    shards = int((total or 0) // shard_bytes) + 1
    every = max(1, count // (50 * shards))
    sample = pages.where((F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0) & F.col("page_id").isNotNull()).select("page_id").toPandas()["page_id"]
    edges = np.sort(sample.to_numpy())[:: max(1, len(sample) // shards)][1:]

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.fillna(-1).to_numpy(np.int64), side="right").astype(np.int32))

    def write_shard(table: pa.Table) -> pa.Table:
        store, path = open_folder(folder)
        shard = table["shard"][0].as_py()
        done, sink, first, last, records, written, digest, temporary = [], None, None, None, 0, 0, None, None

        def close() -> None:
            name = f"pages-{shard:06d}-{len(done):04d}.warc.gz"
            sink.close()
            store.move(temporary, f"{path}/{name}")
            done.append((name, first, last, records, written, digest.hexdigest()))

        for row in table.sort_by([("page_id", "ascending"), ("digest", "ascending"), ("url", "ascending")]).drop_columns("shard").to_batches(max_chunksize=64):
            for page in row.to_pylist():
                if sink is None:
                    temporary = f"{path}/.writing-{uuid.uuid4().hex}"
                    sink, first, records, written, digest = store.open_output_stream(temporary, compression=None), page["page_id"], 0, 0, hashlib.sha256()
                member = compress(record(page, date))
                sink.write(member)
                digest.update(member)
                last, records, written = page["page_id"], records + 1, written + len(member)
                if written >= file_bytes:
                    close()
                    sink = None
        if sink is not None:
            close()
        names = [x.split()[0] for x in MANIFEST.split(", ")]
        return pa.table({n: pa.array([d[i] for d in done], pa.string() if i in (0, 5) else pa.int64()) for i, n in enumerate(names)})

    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    rows.withColumn("shard", shard_of("page_id")).groupBy("shard").applyInArrow(write_shard, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def compress(data: bytes) -> bytes:
    """A gzip member without a time stamp."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(page: dict, date: str) -> bytes:
    """One WARC record with all its headers made anew."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"] or "about:blank")
    body = (page["html"] or "").encode()
    base32 = lambda digest: base64.b32encode(digest).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n".encode() + body
    revisit = page["refers_to"] is not None
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page['page_id']}>", f"WARC-Date: {date}", f"WARC-Target-URI: {url}"]
    if revisit:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    headers += [f"WARC-Payload-Digest: sha1:{base32(bytes.fromhex(page['digest']))}", f"WARC-Block-Digest: sha1:{base32(hashlib.sha1(block).digest())}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The uncompressed gzip members of a file, one at a time."""
    data, parts, unpacker = b"", [], zlib.decompressobj(31)
    while data or (data := stream.read(1 << 20)):
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            parts, unpacker = [], zlib.decompressobj(31)


def parse(data: bytes) -> tuple:
    """The values of RECORDS from one record."""
    head, _, block = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: None if (found := headers.get(name, "<urn:page:None>")[10:-1]) == "None" else int(found)
    digest, kind = base64.b32decode(headers["WARC-Payload-Digest"][5:]), headers["WARC-Type"]
    intact = kind == "revisit" or hashlib.sha1(payload).digest() == digest
    size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if kind == "revisit" else len(payload)
    return page("WARC-Record-ID"), headers["WARC-Target-URI"], kind, size, digest.hex(), page("WARC-Refers-To"), intact


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the files that a manifest lists; intact tells whether a payload has the digest its header states."""
    names = [x.split()[0] for x in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    rows = []
                    for data in members(stream):
                        rows.append(parse(data))
                        if len(rows) == 1000:
                            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows = []
                    if rows:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = manifest.select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, sources: str) -> DataFrame:
    """Write all pages to archives and list the records read back from them."""
    folder = new_work_dir(spark, "archives")
    manifest = write_archives(spark.read.parquet(f"{sources}/pages.parquet"), folder)
    return read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
