"""Web archive (WARC) files with a two-level capture index.

Every task archives the pages it reads: a gzip member for each record. Only the captures' places
travel. They are sorted by URL key, the host's labels in reverse and then the path, and written in
compressed blocks; a directory keeps the first key of each block. To find a capture, the index
file is chosen by its first key, its directory is searched for the block, the block for the
capture, and one range of an archive is read, each archive from front to back.

Payloads of MIN_REVISIT bytes or more are stored once, with the largest page_id; equal ones are
revisit records that name it. Files are written through pyarrow's file systems, so that the folder
may be in any store these reach (file, hdfs, s3, gs). A file's name is new for every attempt, and
only the files of attempts that succeeded are in the index.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendara.llm.workspace import Workspace, broadcast_if_small

MIN_REVISIT = 1000
BLOCK_CAPTURES = 1000
# Captures in one index file, about.
INDEX_CAPTURES = 1_000_000
CAPTURE_TIME = "1970-01-01T00:00:00Z"


def url_key(url: Column) -> Column:
    """``http://www.example.com/a?b`` as ``com,example,www)/a?b``; other texts as they are, null as empty."""
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.coalesce(F.when(F.contains(url, F.lit("://")), key).otherwise(url), F.lit(""))


def _record(capture: dict) -> bytes:
    payload = capture["html"].encode() if capture["kind"] == "response" else b""
    names = {
        "WARC-Type": capture["kind"], "WARC-Record-ID": f"<urn:capture:{capture['page_id']}>", "WARC-Date": CAPTURE_TIME,
        "WARC-Target-URI": json.dumps(capture["url"] or "")[1:-1], "WARC-Payload-Digest": f"sha1:{capture['digest']}",
        "X-Payload-Length": capture["size"], "Content-Type": "text/html", "Content-Length": len(payload)}
    if capture["refers_to"] is not None:
        names["WARC-Refers-To"] = f"<urn:capture:{capture['refers_to']}>"
    head = "".join(f"{name}: {value}\r\n" for name, value in names.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + payload + b"\r\n\r\n", 3, mtime=0)


def read_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one compressed record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def _kinds(pages: DataFrame, work: Workspace) -> DataFrame:
    """``pages`` with key, digest, size, refers_to and kind; html is null for revisits."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    marked = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"), F.sha1(payload).alias("digest"),
                          F.octet_length(payload).cast("long").alias("size"), url_key(F.col("url")).alias("key"))
    stored = (marked.filter(F.col("size") >= MIN_REVISIT).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
              .filter("n > 1 and stored is not null").select("digest", "stored"))
    refers = F.when(F.col("page_id").isNull() | (F.col("stored") != F.col("page_id")), F.col("stored"))
    return (marked.join(broadcast_if_small(work.save(stored, "stored")), "digest", "left").withColumn("refers_to", refers)
            .withColumn("kind", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
            .withColumn("html", F.when(F.col("kind") == "response", F.col("html"))))


def _new_file(folder: str) -> tuple[pyarrow.fs.FileSystem, str, str]:
    """A file system, a fresh path in ``folder`` there, and the path's last part."""
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    name = uuid.uuid4().hex
    return store, f"{path}/{name}", name


def write_archives(pages: DataFrame, folder: str, work: Workspace) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to ``folder``; returns key, page_id, archive, at and length of each capture.

    Null html is an empty payload. Rows that share an id are captures of their own.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path, name = _new_file(folder)
        at = 0
        with store.open_output_stream(f"{path}.warc.gz", compression=None) as archive:
            for batch in batches:
                places = []
                for capture in (row for i in range(0, len(batch), 64) for row in batch.slice(i, 64).to_pylist()):
                    member = _record(capture)
                    archive.write(member)
                    places.append((capture["key"], capture["page_id"], name, at, len(member)))
                    at += len(member)
                if places:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*places), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                                                     ["key", "page_id", "archive", "at", "length"])

    captures = _kinds(pages, work).select("key", "page_id", "url", "html", "digest", "size", "kind", "refers_to")
    return work.save(captures.mapInArrow(write, "key string, page_id long, archive string, at long, length long"), "captures")


def write_index(captures: DataFrame, folder: str, work: Workspace) -> DataFrame:
    """Write the index of ``captures`` to ``folder``; returns each index file with its first key and page_id."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path, name = _new_file(folder)
        directory, block = [], []
        with store.open_output_stream(f"{path}.index", compression=None) as index:
            def close_block() -> None:
                packed = gzip.compress(json.dumps(block).encode(), mtime=0)
                directory.append((*block[0][:2], index.tell(), len(packed)))
                index.write(packed)
                block.clear()

            for batch in batches:
                for place in zip(*(column.to_pylist() for column in batch.columns)):
                    block.append(place)
                    if len(block) == BLOCK_CAPTURES:
                        close_block()
            if block:
                close_block()
        if directory:
            with store.open_output_stream(f"{path}.directory", compression=None) as out:
                out.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_pydict({"index": [name], "first_key": [directory[0][0]], "first_id": [directory[0][1]]})

    placed = captures.select("key", F.coalesce("page_id", F.lit(-1)).alias("page_id"), "archive", "at", "length")
    files = -(-captures.count() // INDEX_CAPTURES) or 1
    return work.save(placed.repartitionByRange(files, "key", "page_id").sortWithinPartitions("key", "page_id", "archive", "at").mapInArrow(
        write, "index string, first_key string, first_id long"), "index")


def locate(wanted: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """page_id, archive, at and length of each capture in ``wanted`` (key, page_id), by two binary searches.

    Where several captures share key and id, each row that asks for them gets another one.
    """
    # One row for each INDEX_CAPTURES captures.
    files = sorted((row.first_key.encode(), row.first_id, row["index"]) for row in index.collect())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        opened, file, directory, block_at, block, last, nth = None, None, [], None, [], None, 0
        for batch in batches:
            found = []
            for key, page_id in zip(*(column.to_pylist() for column in batch.columns)):
                place = (key.encode(), page_id if page_id is not None else -1)
                nth = nth + 1 if place == last else 0
                last = place
                name = files[max(0, bisect.bisect_right(files, place, key=lambda x: x[:2]) - 1)][2]
                if name != opened:
                    with store.open_input_stream(f"{path}/{name}.directory", compression=None) as text:
                        directory = [((k.encode(), i), at, length) for k, i, at, length in json.loads(text.read())]
                    file, opened, block_at = store.open_input_file(f"{path}/{name}.index"), name, None
                # Equal captures may begin in the block before the first one that starts with them.
                entry, skip = max(0, bisect.bisect_left(directory, place, key=lambda x: x[0]) - 1), nth
                while True:
                    if block_at != entry:
                        _, at, length = directory[entry]
                        block, block_at = [((k.encode(), i), *rest) for k, i, *rest in json.loads(gzip.decompress(file.read_at(length, at)))], entry
                    left, right = (search(block, place, key=lambda x: x[0]) for search in (bisect.bisect_left, bisect.bisect_right))
                    if right - left > skip:
                        break
                    skip, entry = skip - (right - left), entry + 1
                found.append((page_id, *block[left + skip][1:]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.string(), pa.int64(), pa.int64()))], ["page_id", "archive", "at", "length"])

    order = ("key", F.coalesce("page_id", F.lit(-1)))
    return wanted.select("key", F.col("page_id").cast("long")).repartitionByRange(max(len(files), 1), *order).sortWithinPartitions(*order).mapInArrow(
        find, "page_id long, archive string, at long, length long")


def read_captures(places: DataFrame, folder: str, tasks: int) -> DataFrame:
    """The records at ``places`` (see ``locate``): page_id, payload_bytes, payload_digest, record_type and refers_to.

    A response's size and digest are those of the payload that was read.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        opened, archive = None, None
        for batch in batches:
            rows = []
            for page_id, name, at, length in zip(*(column.to_pylist() for column in batch.columns)):
                if name != opened:
                    archive, opened = store.open_input_file(f"{path}/{name}.warc.gz"), name
                fields, payload = read_record(archive.read_at(length, at))
                response, refers = fields["WARC-Type"] == "response", fields.get("WARC-Refers-To")
                rows.append((page_id, len(payload) if response else int(fields["X-Payload-Length"]),
                             hashlib.sha1(payload).hexdigest() if response else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                             fields["WARC-Type"], int(refers[len("<urn:capture:"):-1]) if refers else None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return places.repartition(max(tasks, 1), "archive").sortWithinPartitions("archive", "at").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder and look every capture up again; see ``read_captures``.

    The archives stay beside the result. An empty table gives no rows.
    """
    with Workspace(pages.sparkSession) as work:
        folder = work.path("warc")
        captures = write_archives(pages, folder, work)
        index = write_index(captures, folder, work)
        places = locate(pages.select(url_key(F.col("url")).alias("key"), "page_id"), index, folder)
        archives = captures.select("archive").distinct().count()
        return work.save(read_captures(places, folder, archives), "result", keep=True)
