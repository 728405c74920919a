"""Web archives: pages written as WARC records, read back, and indexed as ordered capture histories.

Records are text rows that Spark's own writer stores, gzipped, wherever the
session keeps its tables. Every archive file gives one run of captures sorted by
URL key and time. The runs are dealt out by ranges of that key, and a loser tree
merges the runs that meet in a range, so that the parts in order hold every URL's
captures in order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads under this size are stored again rather than referred to.
LEAST_SHARED = 1000
#: Records in one archive file; a task reads a file at a time.
FILE_RECORDS = 4000
CAPTURES = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string"
)
_CAPTURES = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in map(str.split, CAPTURES.split(", "))])
_ID = re.compile(r"<urn:capture:(-?\d+)>")


def _header(*lines: Column) -> Column:
    """Header lines, those that are null left out, with the blank line that ends them."""
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every page as a WARC record under ``folder``.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the
    largest id is stored and the others become revisit records that name it. A
    null html is an empty payload. A page without an id is always stored. The time of a capture
    is ``captured_at`` if the table has it, or else counts seconds by page id.
    """
    html = F.coalesce("html", F.lit(""))
    time = F.col("captured_at") if "captured_at" in pages.columns else F.timestamp_seconds(F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(2**32)))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
        html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"), F.octet_length(html).alias("bytes"),
        F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
    )
    shared = (
        rows.filter((F.col("bytes") >= LEAST_SHARED) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.max("page_id").alias("stored"), F.min("page_id").alias("least"))
        .filter("stored > least").select(F.col("digest").alias("shared_digest"), "stored")
    )
    revisit = F.col("stored").isNotNull() & (F.col("page_id") < F.col("stored"))
    http = _header(
        F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.col("bytes")),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    named = lambda name, value, end="": F.concat(F.lit(f"{name}: "), value, F.lit(end))
    record = F.concat(
        _header(
            F.lit("WARC/1.1"),
            named("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
            named("WARC-Record-ID", F.concat(F.lit("<urn:capture:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
            F.when(revisit, named("WARC-Refers-To", F.concat(F.lit("<urn:capture:"), F.col("stored"), F.lit(">")))),
            F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            named("WARC-Target-URI", F.col("url")), named("WARC-Date", F.col("time")),
            named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            F.lit("Content-Type: application/http; msgtype=response"),
            named("Content-Length", F.octet_length(block)),
        ),
        block,
    )
    joined = rows.join(shared, (F.col("digest") == F.col("shared_digest")) & (F.col("bytes") >= LEAST_SHARED), "left")
    options = {"compression": "gzip", "lineSep": "\r\n\r\n", "maxRecordsPerFile": FILE_RECORDS}
    joined.select(record.alias("value")).write.options(**options).text(folder)


def url_key(url: str) -> str:
    """The host's parts from the top-level domain down, then path and query, in lower case, without ``www``."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path.rstrip("/") or "/") + (f"?{parts.query}" if parts.query else "")


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a gzipped WARC file."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as file:
        while line := file.readline():
            if line.strip() != b"WARC/1.1":
                raise ValueError(f"a WARC record begins with its version, not with {line[:40]!r}")
            fields = {}
            while line := file.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            yield fields, file.read(int(fields["Content-Length"]))
            file.read(4)


def _capture(fields: dict[str, str], block: bytes, archive: str) -> tuple:
    """The row of one record. A stored payload is measured as it is read; a revisit has only what its headers say."""
    head, _, payload = block.partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(r"Content-Length: (\d+)", head.decode())[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    number = lambda name: int(m[1]) if (m := _ID.match(fields.get(name, ""))) else None
    return (
        url_key(fields.get("WARC-Target-URI", "")), fields["WARC-Date"], number("WARC-Record-ID"), size, digest,
        fields["WARC-Type"], number("WARC-Refers-To"), archive,
    )


def _batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_CAPTURES)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, _CAPTURES.types)], schema=_CAPTURES)


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of every archive file under ``folder``, each file's in order of URL key and time."""

    def read(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in files:
            for path, content in zip(file["path"], file["content"]):
                name = path.as_py().rsplit("/", 1)[-1]
                yield _batch(sorted((_capture(*record, name) for record in records(content.as_py())), key=_order))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(read, CAPTURES)


def merged(sorted_runs: list[list[tuple]]) -> Iterator[tuple]:
    """The rows of sorted runs in order, by a loser tree: each row costs one comparison per level."""
    count = len(sorted_runs)
    heads = [iter(run) for run in sorted_runs]
    rows = [next(head, None) for head in heads]
    keys = [(row is None, _order(row) if row else (), i) for i, row in enumerate(rows)]
    losers = [-1] * count

    def play(player: int) -> int:
        """Send a run up from its leaf; each node keeps the loser, the winner comes out on top."""
        node = (player + count) // 2
        while node > 0:
            if losers[node] < 0:
                losers[node] = player
                return -1
            if keys[losers[node]] < keys[player]:
                losers[node], player = player, losers[node]
            node //= 2
        return player

    winner = 0 if count == 1 else -1
    for run in range(count if count > 1 else 0):
        winner = max(winner, play(run))
    while count and rows[winner] is not None:
        yield rows[winner]
        row = rows[winner] = next(heads[winner], None)
        keys[winner] = (row is None, _order(row) if row else (), winner)
        winner = play(winner)


def capture_histories(captures: DataFrame) -> DataFrame:
    """All captures in global order of URL key, time and page id, part after part.

    ``captures`` holds the runs that ``runs`` gives. A URL with very many captures
    spreads over several parts, by time.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_run: dict[str, list[tuple]] = {}
        for part in batches:
            for row in zip(*(column.to_pylist() for column in part.columns)):
                by_run.setdefault(row[-1], []).append(row)
        # A run's rows arrive in order; a part that Spark joined from several ranges may hold them range by range.
        ordered = [sorted(run, key=_order) for run in by_run.values()]
        batch = []
        for row in merged(ordered):
            batch.append(row)
            if len(batch) == 10_000:
                yield _batch(batch)
                batch = []
        if batch:
            yield _batch(batch)

    return captures.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, CAPTURES)
