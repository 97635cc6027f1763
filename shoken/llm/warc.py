"""Web captures as WARC archives, and back.

Each capture is written as a request, a response and a metadata record. The request and
the metadata name the response in WARC-Concurrent-To. When a payload equals that of an
earlier capture, a revisit record that refers to it takes the response's place. Reading
splits archives into records and then joins the records of each transaction again by
these identifiers, to one nested row per capture.

Archives are gzip files written and read by Spark's own text source, so they can lie in
any store that Spark reaches, and a retried task replaces its file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.sources.catalog import ensure_checkpoint_dir
from shoken.sources.tables import read_table

BREAK = "\r\n\r\n"
DIGITS, LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = ("kind string, id string, concurrent_to string, refers_to string, uri string, digest string, "
          "http_length long, payload_bytes long, payload_digest string, fields string, payload binary")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, from the hex form: five hex digits make four base-32 digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), DIGITS, LETTERS)


def _record(kind: str, id: Column, headers: list[Column], mime: str, block: Column) -> Column:
    lines = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), id),
             F.concat(F.lit("WARC-Date: "), F.col("_date")), *headers, F.lit(f"Content-Type: {mime}"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(BREAK), block)


def write_captures(pages: DataFrame, path: str, *, key: str, url: str, payload: str, date: str = "1970-01-01T00:00:00Z",
                   revisit_bytes: int = 0) -> None:
    """Write every row of `pages` as a transaction under `path`, a new folder.

    Of captures with equal payloads of at least `revisit_bytes` bytes, the one with the
    smallest `key` (an integer) holds the payload. A NULL payload is empty; line breaks in
    a URL are dropped. Rows that share a key share their identifiers.
    """
    rows = pages.select(F.col(key).cast("long").alias("_key"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", "").alias("_url"),
                        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("_body"), F.lit(date).alias("_date"))
    rows = rows.withColumn("_digest", sha1_base32(F.col("_body").cast("binary")))
    firsts = rows.where(F.octet_length("_body") >= revisit_bytes).groupBy("_digest").agg(
        F.min("_key").alias("_first"), F.count(F.lit(1)).alias("_copies")).where("_copies > 1").drop("_copies")
    rows = rows.join(firsts, "_digest", "left")

    def name(number: Column, part: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(f":{part}>"))
    own = name(F.col("_key"), "response")
    uri, digest = F.concat(F.lit("WARC-Target-URI: "), F.col("_url")), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("_digest"))
    to = F.concat(F.lit("WARC-Concurrent-To: "), own)
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("_body"), F.lit(BREAK))
    profile = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    again = F.col("_first").isNotNull() & ~F.col("_key").eqNullSafe(F.col("_first"))
    records = F.array(
        _record("request", name(F.col("_key"), "request"), [uri, to], "application/http; msgtype=request",
                F.concat(F.lit("GET "), F.col("_url"), F.lit(" HTTP/1.1" + BREAK))),
        F.when(again, _record("revisit", own, [uri, digest, profile, F.concat(F.lit("WARC-Refers-To: "), name(F.col("_first"), "response"))],
                              "application/http; msgtype=response", answer))
        .otherwise(_record("response", own, [uri, digest], "application/http; msgtype=response", F.concat(answer, F.col("_body")))),
        _record("metadata", name(F.col("_key"), "metadata"), [uri, to], "application/warc-fields",
                F.concat(F.lit("payloadLength: "), F.octet_length("_body"), F.lit("\r\n"))))
    rows.select(F.explode(records)).write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def _header(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def _parse(header: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    kind, http_length, fields = header.get("warc-type", ""), None, None
    payload = block
    if header.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        length = _header(head).get("content-length", "")
        http_length = int(length) if length.isdigit() else None
    elif kind == "metadata":
        fields = block.decode("utf-8", "replace")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (kind, header.get("warc-record-id"), header.get("warc-concurrent-to"), header.get("warc-refers-to"), header.get("warc-target-uri"),
            header.get("warc-payload-digest", "").removeprefix("sha1:") or None, http_length, len(payload), digest, fields,
            payload if with_payload else None)


def read_records(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """One row per record of the gzip archives under `path`.

    Record lengths decide where a record ends, so payloads may hold anything. A gzip file is
    read by one task as a stream that holds one record at a time. An archive that ends within
    a record raises an error.
    """
    pieces = spark.read.option("lineSep", BREAK).text(path).select(F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"))
    names = [field.split()[0] for field in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n in ("http_length", "payload_bytes") else pa.string())
                            for n in names])
        file, header, parts, have, need = None, None, [], 0, 0

        def ended() -> None:
            if header is not None or b"".join(parts).strip():
                raise ValueError(f"archive ends within a record: {file}")
        for batch in batches:
            rows, size = [], 0
            for value, source in zip(batch.column(0), batch.column(1).to_pylist()):
                if source != file:
                    ended()
                    file, header, parts, have = source, None, [], 0
                parts += [value.as_py(), b"\r\n\r\n"]
                have += len(parts[-2]) + 4
                while have >= (need + 4 if header is not None else 1):
                    data = b"".join(parts)
                    if header is None:
                        data = data.lstrip(b"\r\n")
                        head, found, rest = data.partition(b"\r\n\r\n")
                        if found:
                            header = _header(head)
                            need = int(header["content-length"])
                        else:
                            rest = data
                        parts, have = [rest], len(rest)
                        if not found:
                            break
                    else:
                        rows.append(_parse(header, data[:need], payloads))
                        size += need
                        header, parts, have = None, [data[need + 4:]], len(data) - need - 4
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
        ended()

    return pieces.mapInArrow(run, RECORD)


def read_captures(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """One nested row per capture: (id, response, requests, metadata).

    `response` is the response or revisit record. A capture whose response is missing from
    the archives keeps its other records, with a NULL response. Records of other kinds are
    left out. Responses stored twice under one identifier give a row each.
    """
    ensure_checkpoint_dir(spark)
    records = read_records(spark, path, payloads=False).checkpoint()  # small rows, read three times below

    def attached(kind: str, name: str) -> DataFrame:
        own = records.where(F.col("kind") == kind)
        return own.groupBy(F.coalesce("concurrent_to", "id").alias("id")).agg(F.collect_list(F.struct("uri", "fields")).alias(name))
    answers = (read_records(spark, path) if payloads else records).where(F.col("kind").isin("response", "revisit"))
    answers = answers.select("id", F.struct(*[c for c in answers.columns if c not in ("id", "concurrent_to", "fields")]).alias("response"))
    return answers.join(attached("request", "requests"), "id", "full").join(attached("metadata", "metadata"), "id", "full")


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and report each capture's payload and record type."""
    path = f"{ensure_checkpoint_dir(spark)}/captures-{uuid.uuid4().hex}"
    write_captures(read_table(spark, root, "pages"), path, key="page_id", url="url", payload="html")
    captures = read_captures(spark, path, payloads=False)
    number = r"<urn:capture:(-?[0-9]+):"
    answer, again = F.col("response"), F.col("response.kind") == "revisit"
    # A revisit has no payload of its own: its length and digest are those it declares.
    return captures.select(
        F.regexp_extract("id", number, 1).try_cast("long").alias("page_id"),
        F.when(again, answer["http_length"]).otherwise(answer["payload_bytes"]).alias("payload_bytes"),
        F.when(again, answer["digest"]).otherwise(answer["payload_digest"]).alias("payload_digest"),
        answer["kind"].alias("record_type"),
        F.when(again, F.regexp_extract(answer["refers_to"], number, 1).try_cast("long")).alias("refers_to"),
        answer["uri"].alias("url"), F.size("requests").alias("n_requests"), F.size("metadata").alias("n_metadata"))
