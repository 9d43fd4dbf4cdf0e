"""Keep web pages as WARC archives and index their captures by URL and time.

Archives are written and read by Spark's own file formats, so they may lie in any
store that Spark reaches. Each archive gives a locally sorted run of captures;
the runs are merged into capture histories in global order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.workspace import join_path, materialize, new_run_folder

END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_REVISIT_BYTES = 100


def url_key(url: Column) -> Column:
    """The URL with its host read from right to left, so that a domain's pages sort together; null for no URL."""
    clean = F.lower(F.regexp_replace(url, r"#.*$", ""))
    host = F.regexp_extract(clean, r"^[a-z][a-z0-9+.-]*://([^/?]*)", 1)
    rest = F.regexp_extract(clean, r"^(?:[a-z][a-z0-9+.-]*://[^/?]*)?(.*)$", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def with_revisits(pages: DataFrame, folder: str) -> DataFrame:
    """``pages`` with ``payload``, ``digest`` and ``refers_to``: the smallest page_id with an equal payload, if another.

    Payloads under 100 bytes never refer to others. Equal payloads are found by
    their digests alone. The list of revisits is written under ``folder`` first: its
    size is then known, and payloads are only shuffled if it is too long to broadcast.
    """
    payload = F.coalesce("html", F.lit(""))
    described = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    digests = described.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to")
    revisits = digests.join(firsts.drop("last"), "digest").where("page_id > refers_to").distinct()
    return described.join(materialize(revisits, join_path(folder, "revisits")), ["page_id", "digest"], "left")


def warc_record(captured: Column) -> Column:
    """A record's text without the two line ends that close it; a revisit keeps the HTTP header and leaves out the payload."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}Content-Length: "),
        F.octet_length("payload").cast("string"), F.lit(END + END),
    )
    is_revisit = F.col("refers_to").isNotNull()
    block = F.concat(http, F.when(is_revisit, F.lit("")).otherwise(F.col("payload")))
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    fields = [
        ("WARC-Type", F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", name(F.col("page_id"))),
        ("WARC-Target-URI", target),
        ("WARC-Date", F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{key}: "), value, F.lit(END)) for key, value in fields]
    refers = F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to")), F.lit(f"{END}WARC-Profile: {REVISIT_PROFILE}{END}"))
    return F.concat(F.lit(f"WARC/1.1{END}"), *lines, F.coalesce(refers, F.lit("")), F.lit(END), block)


def write_archives(pages: DataFrame, folder: str | None = None, archive_bytes: int = 32_000_000) -> str:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) and return the archives' folder.

    A null html is an empty payload, a null url an empty target. A record without a
    page_id is a response that no other refers to. Repeated rows give repeated records;
    other columns are ignored. Pages carry no capture time: ids count captures, and each is
    dated one second after the one before, from 2024 on and from the start again after 2**31.
    """
    folder = folder or new_run_folder(pages.sparkSession, "warc")
    archives = join_path(folder, "archives")
    size = pages.agg(F.avg(F.coalesce(F.octet_length("html"), F.lit(0)) + 600)).first()[0] or 1
    captured = F.timestamp_seconds(F.lit(1_704_067_200) + F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(1 << 31)))
    records = with_revisits(pages, folder).select(warc_record(captured).alias("value"))
    per_archive = max(1, int(archive_bytes / size))
    records.write.option("lineSep", END + END).option("maxRecordsPerFile", per_archive).text(archives)
    return archives


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], memoryview]]:
    """Offset, header fields and block of each record."""
    at, view = 0, memoryview(archive)
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in archive[at : body - 4].decode().split(END)[1:])
        end = body + int(fields["Content-Length"])
        yield at, fields, view[body:end]
        at = end + 4


class LoserTree:
    """Merge sorted runs: each inner node keeps the loser of its match, so a new head replays one path only."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs, self.size = runs, len(runs)
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * self.size
        for run in range(self.size):
            self._play(run)

    def _beats(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None
        return (self.heads[a], a) < (self.heads[b], b)

    def _play(self, winner: int) -> None:
        node = (winner + self.size) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the first to arrive waits for its opponent
                self.losers[node] = winner
                return
            if self._beats(other, winner):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        return self

    def __next__(self) -> tuple:
        winner = self.losers[0] if self.size else None
        head = None if winner is None else self.heads[winner]
        if head is None:
            raise StopIteration
        self.heads[winner] = next(self.runs[winner], None)
        self._play(winner)
        return head


CAPTURES = {
    "run": pa.string(), "url_key": pa.string(), "captured_at": pa.string(), "page_id": pa.int64(), "url": pa.string(),
    "offset": pa.int64(), "record_type": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
    "refers_to": pa.int64(),
}
CAPTURE_SCHEMA = ", ".join(f"{name} {'bigint' if kind == pa.int64() else 'string'}" for name, kind in CAPTURES.items())


def _page(name: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d*)>", name)[1] if name else ""
    return int(number) if number else None


def _capture(run: str, offset: int, fields: dict[str, str], block: memoryview) -> dict:
    """Index entry of one record. A response's payload is hashed and must match the digest in its header."""
    head = bytes(block[:200]).index(b"\r\n\r\n") + 4
    size = int(re.search(rb"Content-Length: (\d+)", bytes(block[:head]))[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response":
        found = hashlib.sha256(block[head:]).hexdigest()
        if found != digest or len(block) - head != size:
            raise ValueError(f"{run} at {offset}: the payload does not match its header")
    return {
        "run": run, "offset": offset, "captured_at": fields["WARC-Date"], "page_id": _page(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "payload_bytes": size,
        "payload_digest": digest, "refers_to": _page(fields.get("WARC-Refers-To")),
    }


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one key range, which arrive one after another, each in order."""
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            runs.setdefault(row[0], []).append(((*row[1:3], row[3] is not None, row[3] or 0), row))
    merged = LoserTree([iter(rows) for rows in runs.values()])
    while block := [row for _, row in islice(merged, 10_000)]:
        columns = [pa.array(values, kind) for values, kind in zip(zip(*block, strict=True), CAPTURES.values(), strict=True)]
        yield pa.RecordBatch.from_arrays(columns, list(CAPTURES))


def capture_index(archives: DataFrame) -> DataFrame:
    """Captures of all archives (rows of ``path`` and ``content``) in the order of URL key, capture time and page_id.

    One row per record: archive (``run``) and ``offset``, ``url_key``, ``url``,
    ``captured_at``, ``page_id``, ``record_type``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, and ``refers_to``.

    Each archive's captures are a sorted run. Runs are cut at common key ranges,
    and each range merges its pieces of all runs. Ranges are cut by key, time and
    page together, so one URL with very many captures spreads over several.
    """

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                archive = content.as_buffer().to_pybytes()
                rows = [_capture(path.as_py(), *record) for record in read_records(archive)]
                for at in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_pylist(rows[at : at + 10_000], schema)

    schema = pa.schema([(name, kind) for name, kind in CAPTURES.items() if name != "url_key"])
    found = archives.select("path", "content").mapInArrow(captures, CAPTURE_SCHEMA.replace("url_key string, ", ""))
    keyed = found.withColumn("url_key", F.coalesce(url_key(F.col("url")), F.lit(""))).select(*CAPTURES)
    order = ["url_key", "captured_at", "page_id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions("run", *order).mapInArrow(_merge_runs, CAPTURE_SCHEMA)


def archive_and_index(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` as archives, then read the archives back as an index of captures."""
    archives = write_archives(pages, folder)
    return capture_index(pages.sparkSession.read.format("binaryFile").load(archives))
