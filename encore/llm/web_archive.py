"""Web pages as WARC records inside ZIP packages, written and read on the executors.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``, one
gzip member per record, and ``indexes/index.cdxj``, a line per record with its
place. The reader looks only at a package's end, where the central directory
(ZIP64 where needed) says where the members lie, then at the index, and reads the
records by byte range; nothing is unpacked. Files are reached through their URI,
on any store that PyArrow opens.
"""

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sinks.scratch import cut_lineage

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of neighbouring records fetched by one read, unless a single record is larger.
BLOCK_BYTES = 4 << 20
#: Bytes of records that one task reads, about.
TASK_BYTES = 32 << 20


def open_store(uri: str) -> tuple:
    """(file system, path) of a URI; ``file:/x`` is accepted as Spark writes it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def sha1_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# --- writing ---

def record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of page ``refers_to`` without it."""
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{name}>"),
               ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{sha1_digest(payload)}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if url is not None:
        # Control characters would end the header line early.
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes one record per page, a package per task, into ``folder``; returns the packages' URIs.

    A NULL payload counts as empty. Of pages with equal payloads the one with the
    largest id is written in full and the others as revisits of it; rows repeating
    that id are all written in full. Pages without an id are revisits where their
    payload has a page with an id, and written in full otherwise. A rerun task
    writes a new file and only files in the result count.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload_column), F.lit("")).alias("payload"))
    digest = F.sha2("payload", 256)
    # Stored, so that adaptive execution can split a payload that very many pages share.
    full = cut_lineage(rows.groupBy(digest.alias("digest")).agg(F.max("id").alias("full_id")))
    rows = (rows.withColumn("digest", digest).join(full, "digest")
            .select("id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("full_id")), F.col("full_id"))
                    .cast("string").alias("refers_to"), F.col("id").cast("string").alias("name")))

    def write(batches):
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        file_name, package, lines = f"{uuid.uuid4().hex}.wacz", None, []
        for batch in batches:
            if package is None and len(batch):
                target = store.open_output_stream(f"{root}/{file_name}")
                package = zipfile.ZipFile(target, "w", zipfile.ZIP_STORED)
                member, offset = package.open(ARCHIVE, "w", force_zip64=True), 0
            for name, url, payload, refers_to in zip(batch["name"], batch["url"], batch["payload"], batch["refers_to"]):
                data = gzip.compress(record(name, url, payload.encode("utf-8", "surrogatepass"), refers_to, date), 6, mtime=0)
                member.write(data)
                lines.append(json.dumps({"url": url, "offset": offset, "length": len(data)}))
                offset += len(data)
        if package is not None:
            member.close()
            package.writestr(INDEX, "\n".join(lines))
            package.close()
            target.close()
            yield pd.DataFrame({"archive": [f"{folder}/{file_name}"]})

    return cut_lineage(rows.select("name", "url", "payload", "refers_to").mapInPandas(write, "archive string"))


# --- reading ---

@dataclass(frozen=True)
class Member:
    """A file inside a package: where its bytes start, how many there are, and whether they are stored."""

    name: str
    start: int
    size: int
    stored: bool


def read_directory(file) -> dict:
    """name -> :class:`Member` from the central directory of an open, seekable ZIP file.

    Sizes and offsets that don't fit 32 bits come from the ZIP64 directory end and
    from the entries' ZIP64 fields.
    """
    total = file.seek(0, io.SEEK_END) or file.tell()
    tail_start = max(0, total - 65_557 - 20)
    file.seek(tail_start)
    tail = file.read(total - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    entries, size, start = struct.unpack("<H2I", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack("<Q", tail[end - 12:end - 4])[0])
        entries, size, start = struct.unpack("<3Q", file.read(56)[32:56])
    file.seek(start)
    directory, members, at = file.read(size), {}, 0
    for _ in range(entries):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, unpacked, name_length, extra_length, comment_length = struct.unpack("<2I3H", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        while len(extra) >= 4:
            kind, length = struct.unpack("<2H", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[4:4 + length // 8 * 8]))
                unpacked = next(wide) if unpacked == 0xFFFFFFFF else unpacked
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + length:]
        file.seek(header + 26)
        local_name, local_extra = struct.unpack("<2H", file.read(4))
        members[name] = Member(name, header + 30 + local_name + local_extra, packed, method == 0)
        at += 46 + name_length + extra_length + comment_length
    return members


def record_blocks(file, block_bytes: int = BLOCK_BYTES) -> list:
    """(start, lengths) of runs of neighbouring records, from the package's directory and index."""
    members = read_directory(file)
    archive, index = members[ARCHIVE], members[INDEX]
    if not (archive.stored and index.stored):
        raise ValueError("archive members must be stored, not compressed, to be read by range")
    file.seek(index.start)
    blocks = []
    for line in file.read(index.size).decode().splitlines():
        place = json.loads(line[line.index("{"):])
        start = archive.start + place["offset"]
        if not blocks or blocks[-1][0] + sum(blocks[-1][1]) != start or sum(blocks[-1][1]) >= block_bytes:
            blocks.append((start, []))
        blocks[-1][1].append(place["length"])
    return blocks


def parse_record(data: bytes) -> tuple:
    """(id, url, type, refers to, payload bytes, digest, payload or None) of one record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?im)^content-length: *(\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or sha1_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda value: int(value[10:-1]) if value and value.startswith("<urn:page:") else None
    return (page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, page(fields.get("WARC-Refers-To")),
            size, digest, payload if kind == "response" else None)


RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def read_archives(archives: DataFrame, archive_column: str = "archive", block_bytes: int = BLOCK_BYTES,
                  task_bytes: int = TASK_BYTES) -> DataFrame:
    """One row per record of the packages that a column of URIs names.

    One task finds a package's records, and blocks of them are then dealt over as
    many tasks as their bytes call for, so a large package is read in parallel. The
    blocks are found when this function is called. A revisit has no payload of its
    own; its size and digest are those of the page it refers to. Response payloads
    are checked against their digests. NULL URIs and empty inputs give no rows.
    """
    def locate(batches):
        for batch in batches:
            for uri in batch["archive"]:
                store, path = open_store(uri)
                with store.open_input_file(path) as file:
                    found = record_blocks(file, block_bytes)
                yield pd.DataFrame({"archive": uri, "start": [s for s, _ in found], "lengths": [n for _, n in found]})

    def read(batches):
        for batch in batches:
            for uri, start, lengths in zip(batch["archive"], batch["start"], batch["lengths"]):
                store, path = open_store(uri)
                with store.open_input_file(path) as file:
                    data = file.read_at(int(sum(lengths)), int(start))
                rows, at = [], 0
                for length in lengths:
                    rows.append(parse_record(data[at:at + length]))
                    at += length
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    uris = archives.select(F.col(archive_column).alias("archive")).dropna()
    blocks = cut_lineage(uris.mapInPandas(locate, "archive string, start long, lengths array<long>"))
    held = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    # With a number given, adaptive execution doesn't merge these few small rows into one task.
    return blocks.repartition(-(-held // task_bytes) or 1).mapInPandas(read, RECORD)
