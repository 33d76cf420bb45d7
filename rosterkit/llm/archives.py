"""Converting legacy ARC web archives to WARC, and reading WARC archives."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.common import written

#: The fields of a record's header line, by the version that the archive's own record declares.
ARC_FIELDS = {
    "1": ("uri", "ip", "date", "mime", "length"),
    "2": ("uri", "ip", "date", "mime", "status", "checksum", "location", "offset", "archive", "length"),
}
ARC_COLUMNS = "archive string, position long, uri string, ip string, date string, mime string, http_header string, payload binary"
WARC_COLUMNS = "header string, http_header string, payload binary"
CRLF = b"\r\n"
#: Records whose payloads are shorter always keep them.
SHORTEST_REVISITED = 1000


def _opened(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _whole(file: io.BufferedIOBase, length: int, where: str) -> bytes:
    block = file.read(length)
    if len(block) != length:
        raise ValueError(f"{where}: {length} bytes declared, {len(block)} left")
    return block


def split_http(block: bytes) -> tuple[str | None, bytes]:
    """An HTTP message's header and body; of another block, no header and all of it."""
    if not block.startswith(b"HTTP/"):
        return None, block
    header, _, body = block.partition(CRLF + CRLF)
    return header.decode("latin-1"), body


def arc_records(content: bytes, name: str) -> Iterator[tuple]:
    """The records of an ARC file, compressed or not, its own ``filedesc`` records included.

    A ``filedesc`` record declares the version that holds up to the next one, so files
    that were joined can be read. URLs may hold blanks: fields are counted from the end.
    """
    file, fields, position = _opened(content), ARC_FIELDS["1"], 0
    while line := file.readline():
        if not line.strip():
            continue
        head = line.decode("utf-8", "replace").rstrip("\r\n")
        if head.startswith("filedesc://"):
            length = int(head.rsplit(" ", 1)[1])
            block = _whole(file, length, name)
            version = block.split(b" ", 1)[0].decode()
            if version not in ARC_FIELDS:
                raise ValueError(f"{name}: unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            values = dict(zip(ARC_FIELDS["1"], head.rsplit(" ", 4)))
        else:
            values = dict(zip(fields, head.rsplit(" ", len(fields) - 1)))
            if len(values) != len(fields):
                raise ValueError(f"{name}: record {position} has a header line of {len(values)} fields: {head[:200]!r}")
            block = _whole(file, int(values["length"]), name)
        yield name, position, values["uri"], values["ip"], values["date"], values["mime"], *split_http(block)
        position += 1


def warc_records(content: bytes, name: str) -> Iterator[tuple]:
    """Header, HTTP header and payload of each record of a WARC file, compressed or not."""
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        lines = [line]
        while (line := file.readline()).strip():
            lines.append(line)
        length = next(int(x.split(b":", 1)[1]) for x in lines if x.lower().startswith(b"content-length:"))
        yield b"".join(lines).decode(), *split_http(_whole(file, length, name))


def _read(spark: SparkSession, path: str, parse, columns: str) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]

    def records(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for name, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for row in parse(content, name):
                    rows.append(row)
                    held += len(row[-1])
                    if held > 1 << 23:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(records, columns)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files in a folder: archive, position, uri, ip, date, mime, http_header and payload.

    A file is read in one task, its records in small batches.
    """
    return _read(spark, path, arc_records, ARC_COLUMNS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder: their fields, HTTP header and payload.

    Revisits have the HTTP header of their own capture and an empty payload.
    """
    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit("")).alias(name)

    names = {"WARC-Record-ID": "record_id", "WARC-Type": "record_type", "WARC-Target-URI": "uri", "WARC-Date": "date",
             "WARC-Payload-Digest": "payload_digest", "WARC-Refers-To": "refers_to"}
    return (_read(spark, path, warc_records, WARC_COLUMNS)
            .select(*(field(k).alias(v) for k, v in names.items()), "http_header", "payload"))


def convert(records: DataFrame, target: str, prefer: Column) -> None:
    """Writes the records of ``read_arc`` as WARC records to gzip-compressed files in folder ``target``.

    Dates become ISO 8601; ids are UUIDs made from what identifies the capture; HTTP
    captures become responses, archive descriptions warcinfo, others resources. Digests
    are hexadecimal SHA-1 sums of the payload. Of responses with equal payloads of 1000
    bytes or more, the one with the greatest ``prefer`` stays (ties: greatest id); the
    others become revisits of it, with their own HTTP header.
    """
    name = F.md5(F.concat_ws(" ", "archive", "position", "uri", "date"))
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    kind = (F.when(F.col("uri").startswith("filedesc://"), "warcinfo")
            .when(F.col("http_header").isNotNull(), "response").otherwise("resource"))
    rows = records.select(
        F.regexp_replace(name, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>").alias("id"),
        date.alias("date"), kind.alias("kind"), "uri", "ip", "mime", "http_header", "payload",
        F.sha1("payload").alias("digest"), prefer.alias("prefer"))
    comparable = (F.col("kind") == "response") & (F.octet_length("payload") >= SHORTEST_REVISITED)
    # Only payloads that occur more than once; where these are few, Spark needn't shuffle the records.
    repeated = written(rows.where(comparable).groupBy(F.col("digest").alias("same"))
                       .agg(F.max_by(F.struct("id", "uri", "date"), F.struct("prefer", "id")).alias("first"),
                            F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    rows = (rows.join(repeated, comparable & (F.col("digest") == F.col("same")), "left")
            .withColumn("again", F.coalesce(F.col("first.id") != F.col("id"), F.lit(False))))

    again, http = F.col("again"), F.col("http_header").isNotNull()
    line_end, gap = "\r\n", F.lit(CRLF + CRLF)
    block = F.when(http, F.concat(F.encode("http_header", "ISO-8859-1"), gap,
                                  F.when(again, F.lit(b"")).otherwise(F.col("payload")))).otherwise(F.col("payload"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    header = F.concat_ws(
        line_end, F.lit("WARC/1.1"), field("WARC-Type", F.when(again, "revisit").otherwise(F.col("kind"))),
        field("WARC-Record-ID", F.col("id")), field("WARC-Date", F.col("date")),
        F.when(F.col("kind") != "warcinfo", field("WARC-Target-URI", F.col("uri"))),
        F.when(F.col("kind") != "warcinfo", field("WARC-IP-Address", F.col("ip"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(again, field("WARC-Refers-To", F.col("first.id"))),
        F.when(again, field("WARC-Refers-To-Target-URI", F.col("first.uri"))),
        F.when(again, field("WARC-Refers-To-Date", F.col("first.date"))),
        field("Content-Type", F.when(http, "application/http; msgtype=response")
              .when(F.col("kind") == "warcinfo", "application/warc-fields").otherwise(F.col("mime"))),
        field("Content-Length", F.octet_length("block").cast("string")))
    # Spark's text files are each value and then the separator: a record's two closing line ends.
    (rows.withColumn("block", block)
     .select(F.concat(F.encode(header, "UTF-8"), gap, F.col("block")).cast("string").alias("value"))
     .write.option("lineSep", line_end * 2).option("compression", "gzip").option("maxRecordsPerFile", 20_000).text(target))
