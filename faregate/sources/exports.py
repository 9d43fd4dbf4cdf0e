"""Ingest of raw turnstile export files, given as lines of bytes per file.

An export file arrives as ``(file_name, line_no, content)`` rows, ``content``
being the line's bytes without the line feed (``lines_from_files`` produces
the same shape from a folder of files). The ingest is three Spark steps:

1. Per line: strip a UTF-8 byte-order mark (line 1) and one trailing carriage
   return, then count fields split on ``;`` outside double quotes.
2. Per file (one small aggregation, one row per file): the encoding (UTF-8 if
   every line is valid UTF-8, else Latin-1), the header, the widest line, and
   from the header the layout: NAMED (all ten standard names present), PACKED
   (one quoted field holding the ``;`` row), PADDED (four fields, the first
   holding ``FECHA;DESDE;HASTA``) or ANY (the first field holding ``;`` and
   ``FECHA``). Files with no layout, a packed header under ten inner fields or
   a line wider than the header are rejected with that reason.
3. Per data line of an accepted file: decode with the file's encoding and bind
   the ten standard columns by header name (NAMED) or by position inside the
   packed field. Lines equal to the header are dropped; empty fields are NULL.

The manifest joins back to the lines on ``file_name``; it has one row per
file, so Spark broadcasts it when small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregate.sources.tables import RAW_COLUMNS

_BOM = b"\xef\xbb\xbf"
LAYOUTS = ["NAMED", "PACKED", "PADDED", "ANY"]
MANIFEST_COLUMNS = ["file_name", "encoding", "layout", "status", "reason", "data_rows"]
ROW_COLUMNS = [*RAW_COLUMNS, "source_file", "line_no"]


def _strip_bytes(content: Column, line_no: Column) -> Column:
    """Line bytes without a leading BOM on line 1 and without one trailing carriage return."""
    bom = F.lit(bytearray(_BOM))
    no_bom = F.when(
        (line_no == 1) & (F.substring(content, 1, 3) == bom), F.substring(content, 4, 1 << 30)
    ).otherwise(content)
    n = F.octet_length(no_bom)
    return F.when(F.substring(no_bom, -1, 1) == F.lit(bytearray(b"\r")), F.substring(no_bom, 1, n - 1)).otherwise(no_bom)


def _decode(content: Column, encoding: Column) -> Column:
    return F.when(encoding == "UTF-8", F.decode(content, "UTF-8")).otherwise(F.decode(content, "ISO-8859-1"))


def split_fields(text: Column) -> Column:
    """Fields of a ';'-separated line; a double-quoted field may hold ';' and counts as one.

    A ';' separates where an even number of quotes follows it. The line is cut at its
    quotes, so that of the parts every second one holds separators. These become line
    feeds, which no line contains, and the line is read once however many quotes it has.
    """
    parts = F.split(text, '"', -1)

    def marked(first: int) -> Column:
        return F.array_join(F.transform(parts, lambda part, at: F.when(at % 2 == first, F.replace(part, F.lit(";"), F.lit("\n"))).otherwise(part)), '"')

    quoted = F.split(F.when(F.size(parts) % 2 == 1, marked(0)).otherwise(marked(1)), "\n", -1)
    return F.when(F.contains(text, F.lit('"')), quoted).otherwise(F.split(text, ";", -1))


def unquote(field: Column) -> Column:
    """A CSV field without its surrounding double quotes (doubled quotes inside become one)."""
    quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def prepared_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``.csv`` files with stripped bytes, UTF-8 validity and field count."""
    csv = lines.filter(F.endswith(F.col("file_name"), F.lit(".csv")))
    stripped = _strip_bytes(F.col("content"), F.col("line_no"))
    return csv.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        stripped.alias("bytes"),
        F.is_valid_utf8(F.col("content").cast("string")).alias("valid_utf8"),
        # ';' and '"' are single ASCII bytes in both encodings, so fields can be
        # counted on the Latin-1 reading before the file's encoding is known.
        F.size(split_fields(F.decode(stripped, "ISO-8859-1"))).alias("fields"),
    )


def manifest(lines: DataFrame) -> DataFrame:
    """One row per file: encoding, header, layout, status before counting rows, reason.

    Columns: file_name, encoding, layout, status, reason, header, header_fields,
    packed_pos, inner_header, lines. ``status`` is ``skipped``, ``rejected`` or
    ``accepted`` here; ``ingest_manifest`` turns accepted into loaded or empty.
    """
    prepared = prepared_lines(lines)
    per_file = prepared.groupBy("file_name").agg(
        F.bool_and("valid_utf8").alias("utf8"),
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("line_no") > 1, F.col("fields"))).alias("widest"),
        F.max(F.when(F.col("line_no") == 1, F.col("bytes"))).alias("header_bytes"),
    )
    encoding = F.when(F.col("utf8"), F.lit("UTF-8")).otherwise(F.lit("Latin-1"))
    files = per_file.withColumn("encoding", encoding).withColumn("header", _decode(F.col("header_bytes"), F.col("encoding")))
    files = files.withColumn("header_fields", split_fields(F.col("header")))

    hf = F.col("header_fields")
    n = F.size(hf)
    named = F.forall(F.array(*[F.lit(c) for c in RAW_COLUMNS]), lambda name: F.array_contains(hf, name))
    first = F.element_at(hf, 1)
    packed = (n == 1) & F.contains(first, F.lit(";"))
    padded = (n == 4) & F.contains(first, F.lit("FECHA;DESDE;HASTA"))
    any_pos = F.array_position(
        F.transform(hf, lambda f: F.contains(f, F.lit(";")) & F.contains(f, F.lit("FECHA"))), F.lit(True)
    ).cast("int")
    layout = (
        F.when(named, "NAMED").when(packed, "PACKED").when(padded, "PADDED").when(any_pos > 0, "ANY")
    )
    files = files.withColumn("layout", layout).withColumn(
        "packed_pos",
        F.when(F.col("layout").isin("PACKED", "PADDED"), F.lit(1)).when(F.col("layout") == "ANY", any_pos),
    )
    inner = unquote(F.element_at(hf, F.col("packed_pos")))
    files = files.withColumn("inner_header", F.when(F.col("packed_pos").isNotNull(), inner))
    too_few = F.col("packed_pos").isNotNull() & (F.size(F.split(F.col("inner_header"), ";", -1)) < 10)
    wider = F.coalesce(F.col("widest") > n, F.lit(False))
    reason = (
        F.when(F.col("layout").isNull(), "no layout")
        .when(too_few, "too few fields")
        .when(wider, "line wider than header")
    )
    files = files.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNotNull(), "rejected").otherwise("accepted")
    )
    return files.select(
        "file_name", "encoding", "layout", "status", "reason", "header", "header_fields", "packed_pos", "inner_header", "lines"
    )


def skipped_files(lines: DataFrame) -> DataFrame:
    """Files whose name does not end in ``.csv``: never read."""
    others = lines.filter(~F.endswith(F.col("file_name"), F.lit(".csv"))).select("file_name").distinct()
    return others.select(
        "file_name",
        F.lit(None).cast("string").alias("encoding"),
        F.lit(None).cast("string").alias("layout"),
        F.lit("skipped").alias("status"),
        F.lit(None).cast("string").alias("reason"),
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Every line of every ``.csv`` file as text, one encoding per file, without BOM and CR."""
    prepared = prepared_lines(lines)
    enc = prepared.groupBy("file_name").agg(
        F.when(F.bool_and("valid_utf8"), F.lit("UTF-8")).otherwise(F.lit("Latin-1")).alias("encoding")
    )
    out = prepared.join(enc, "file_name")
    return out.select("file_name", "line_no", _decode(F.col("bytes"), F.col("encoding")).alias("text"), "encoding")


def rejected_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every line of each rejected file as text in the file's encoding, with the file's reason.

    ``files`` is the per-file manifest; it holds one row per file, so it stays
    small however many lines the files have, and Spark may broadcast it once
    its size is known. The lines are read once and are not grouped.
    """
    rejected = files.filter(F.col("status") == "rejected").select("file_name", "reason", "encoding")
    out = prepared_lines(lines).join(rejected, "file_name")
    return out.select("file_name", "reason", "line_no", _decode(F.col("bytes"), F.col("encoding")).alias("text"))


def data_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The ten standard columns of every data line of the accepted files in ``files``."""
    accepted = files.filter(F.col("status") == "accepted").select(
        "file_name", "encoding", "layout", "header", "header_fields", "packed_pos", "inner_header"
    )
    body = prepared_lines(lines).filter(F.col("line_no") > 1).select("file_name", "line_no", "bytes")
    joined = body.join(accepted, "file_name")
    text = _decode(F.col("bytes"), F.col("encoding"))
    with_fields = joined.withColumns({"text": text, "fields": split_fields(text)})

    is_named = F.col("layout") == "NAMED"
    with_packed = with_fields.withColumn(
        "packed_text", F.when(~is_named, unquote(F.try_element_at(F.col("fields"), F.col("packed_pos"))))
    )
    # A blank or short line has no packed field; it differs from the header and gives a row of NULLs.
    repeats_header = F.when(is_named, F.col("text") == F.col("header")).otherwise(F.col("packed_text").eqNullSafe(F.col("inner_header")))
    keep = ~repeats_header

    # The ten values are built once as an array (by header name, or by position
    # inside the packed field) and then taken apart, so each column does not
    # repeat the whole lookup expression.
    names = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    by_name = F.transform(
        names,
        lambda name: F.try_element_at(F.col("fields"), F.array_position(F.col("header_fields"), name).cast("int")),
    )
    inner = F.split(F.col("packed_text"), ";", -1)
    by_pos = F.transform(F.sequence(F.lit(1), F.lit(len(RAW_COLUMNS))), lambda i: F.try_element_at(inner, i))
    values = with_packed.filter(keep).select(
        F.when(is_named, by_name).otherwise(by_pos).alias("_values"), "file_name", "line_no"
    )
    return values.select(
        *[_empty_to_null(F.col("_values")[i]).alias(name) for i, name in enumerate(RAW_COLUMNS)],
        F.col("file_name").alias("source_file"),
        "line_no",
    )


def ingest_manifest(files: DataFrame, rows: DataFrame, skipped: DataFrame) -> DataFrame:
    """Final manifest: accepted files become ``loaded`` (some rows) or ``empty``, with their row counts."""
    counts = rows.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("_rows"))
    with_counts = files.join(counts, "file_name", "left")
    n = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    status = F.when(F.col("status") == "accepted", F.when(n > 0, "loaded").otherwise("empty")).otherwise(F.col("status"))
    out = with_counts.select(
        "file_name",
        "encoding",
        "layout",
        status.alias("status"),
        "reason",
        F.when(F.col("status") == "accepted", n).otherwise(F.lit(0).cast("bigint")).alias("data_rows"),
    )
    return out.unionByName(skipped.withColumn("data_rows", F.lit(0).cast("bigint")))


def line_rows(files: DataFrame) -> DataFrame:
    """Lines as Spark's text source reads them, with the file and the part of it they come from.

    ``files`` is a batch or streaming read of text files with ``TEXT_OPTIONS``. A part is what one
    task reads of a file.
    """
    part = {name: F.col(f"_metadata.{name}") for name in ("file_path", "file_name", "file_size", "file_block_start")}
    part["file_name"] = F.url_decode(F.replace(part["file_name"], F.lit("+"), F.lit("%2B")))  # blanks come as %20
    return files.select(*(column.alias(name) for name, column in part.items()), F.col("value").cast("binary").alias("content"))


def number_lines(rows: DataFrame) -> DataFrame:
    """``(file_name, line_no, content)`` from ``line_rows`` with ``place``, which grows within every part of a file.

    Only the parts are counted and summed up, one row each; lines are not shuffled or
    sorted. The text source drops a byte-order mark at the start of a file; where the
    file's size shows that it did, the first line gets it back.
    """
    part = ["file_path", "file_block_start"]
    in_file = Window.partitionBy("file_path")
    earlier = in_file.orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*part, "file_size").agg(
        F.min("place").alias("first"), F.count("*").alias("lines"), F.sum(F.octet_length("content") + 1).alias("bytes")
    )
    counted = parts.select(
        *part, "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
        (F.col("file_size") - F.sum("bytes").over(in_file) >= len(_BOM) - 1).alias("marked"),
    )
    line_no = (F.col("place") - F.col("first") + F.col("before") + 1).cast("int")
    content = F.when((line_no == 1) & F.col("marked"), F.concat(F.lit(bytearray(_BOM)), "content")).otherwise(F.col("content"))
    return rows.join(counted, part).select("file_name", line_no.alias("line_no"), content.alias("content"))


#: Lines end at line feeds alone; a carriage return before one belongs to the line.
TEXT_OPTIONS = {"lineSep": "\n"}


def lines_from_files(spark: SparkSession, folder: str | list[str], pattern: str = "*") -> DataFrame:
    """Read a folder (not its sub-folders), or the files named, as ``(file_name, line_no, content)`` rows.

    Large files are read in parts by several tasks.
    """
    files = spark.read.options(**TEXT_OPTIONS).option("pathGlobFilter", pattern).text(folder)
    return number_lines(line_rows(files).withColumn("place", F.monotonically_increasing_id()))
