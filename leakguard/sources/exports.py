"""Delivered CSV exports kept as physical lines.

An export is delivered as lines (file_name, line_no, text, landed_at); a
file may be delivered again later, and only its latest delivery counts. The
functions here check deliveries against what was due, fingerprint them and
parse them into typed flow rows, quarantining lines that do not fit.

Every step is a projection or an aggregation over lines, but for the fingerprint,
which reads each delivery's lines in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakguard.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from leakguard.sources.flow_schema import FLOW_SCHEMA, NULL_TOKENS

BOM = "\ufeff"
# A line's ending: \r\n or \n, at most once, at the very end.
LINE_END_PATTERN = r"\r?\n$"


def without_line_end(text: Column) -> Column:
    return F.regexp_replace(text, LINE_END_PATTERN, "")


def header_text(text: Column) -> Column:
    """Line 1 without a leading byte-order mark and without its line ending."""
    return without_line_end(F.regexp_replace(text, f"^{BOM}", ""))


def capture_date(file_name: Column) -> Column:
    """The date of the 8-digit yyyymmdd group in an export's name, null without one."""
    digits = F.regexp_extract(file_name, r"(?<![0-9])([0-9]{8})(?![0-9])", 1)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery (largest landed_at) of each file.

    The per-file maxima are one row per file; joining them back keeps the
    plan an equi-join that Spark may broadcast after measuring its size.
    """
    latest = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    return lines.join(latest, ["file_name", "landed_at"], "left_semi")


def verify_deliveries(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """One verdict per due export (manifest row), missing exports included."""
    latest = latest_deliveries(lines)
    stats = latest.groupBy("file_name").agg(
        F.count_if(F.col("line_no") > 1).alias("data_rows"),
        F.first(F.when(F.col("line_no") == 1, header_text(F.col("text"))), True).alias("header"))
    joined = manifest.join(stats, "file_name", "left")
    present = F.col("data_rows").isNotNull()
    header = F.col("header")
    header_cols = (F.length(header) - F.length(F.regexp_replace(header, ",", "")) + 1).cast("int")
    header_ok = present & F.coalesce(header.startswith(F.col("header_prefix"))
                                     & header.endswith(F.col("header_suffix")), F.lit(False))
    cols_ok = present & F.coalesce(header_cols == F.col("expected_cols"), F.lit(False))
    rows_ok = present & F.coalesce(F.col("data_rows") == F.col("expected_rows"), F.lit(False))
    return joined.select(
        "file_name", present.alias("present"),
        F.when(present, F.col("data_rows")).cast("long").alias("data_rows"),
        F.when(present, header_cols).alias("header_cols"),
        header_ok.alias("header_ok"), cols_ok.alias("cols_ok"), rows_ok.alias("rows_ok"),
        (header_ok & cols_ok & rows_ok).alias("ok"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One running digest per delivery over lines sorted by delivery and line."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for (name, landed), lines in groupby(rows, key=itemgetter(0, 1)):
        digest, size = hashlib.sha256(), None
        for *_, text in lines:
            if text is not None:
                digest.update(text)
                size = (size or 0) + len(text)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name], pa.string()), pa.array([landed], pa.timestamp("us")), pa.array([size], pa.int64()),
             pa.array([digest.hexdigest()[:16]])], ["file_name", "landed_at", "n_bytes", "sha256_16"])


def fingerprint_deliveries(lines: DataFrame) -> DataFrame:
    """Per delivery: n_bytes and the first 16 hex digits of the SHA-256 of its
    lines' UTF-8 bytes concatenated in line order.

    A digest is sequential over a file's bytes, so one task reads a delivery's sorted
    lines; it holds one batch of them at a time, whatever the size.
    """
    delivery = ["file_name", "landed_at"]
    return (lines.where(F.col("file_name").isNotNull() & F.col("landed_at").isNotNull())
            .select("file_name", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), "line_no",
                    F.encode("text", "UTF-8").alias("text"))
            .repartition(*delivery).sortWithinPartitions(*delivery, "line_no", "text")
            .select(*delivery, "text")
            .mapInArrow(_digests, "file_name string, landed_at timestamp_ntz, n_bytes long, sha256_16 string"))


def _typed(value: Column, kind: T.DataType) -> Column:
    """A field (null tokens already null) typed as ``kind``; null when not a
    number of that type."""
    if isinstance(kind, T.StringType):
        return value
    pattern = INTEGER_PATTERN if isinstance(kind, (T.LongType, T.IntegerType)) else DECIMAL_PATTERN
    return F.when(value.rlike(pattern), value.try_cast(kind))


def delivery_headers(lines: DataFrame, schema: T.StructType = FLOW_SCHEMA) -> DataFrame:
    """One row per delivery: file_name, landed_at and header_ok, null where line 1 is missing."""
    expected = ",".join(schema.fieldNames())
    return lines.groupBy("file_name", "landed_at").agg(
        F.max(F.when(F.col("line_no") == 1, header_text(F.col("text")) == expected)).alias("header_ok"))


def parse_lines(lines: DataFrame, schema: T.StructType = FLOW_SCHEMA) -> DataFrame:
    """Parse data lines, each on its own.

    Returns all non-blank lines after the first with ``file_name, line_no, landed_at, text``,
    the typed fields and ``reason``: null for a line that fits, otherwise why it does not
    ('field_count' or 'bad_value:<column>'). Null tokens are resolved once per line over the field
    array, then each field is typed in a separate projection, which keeps the generated code
    of each stage small.
    """
    names = schema.fieldNames()
    body = lines.where(F.col("line_no") > 1).withColumn("__body", without_line_end(F.col("text")))
    body = body.where(F.col("__body") != "")
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    fields = F.transform(F.split(F.col("__body"), ",", -1),
                         lambda x: F.when(~F.array_contains(tokens, x), x))
    line = ["file_name", "line_no", "landed_at", "text"]
    split = body.select(*line, fields.alias("__f"), F.size(fields).alias("__n"))
    raw = [F.try_element_at(F.col("__f"), F.lit(i + 1)) for i in range(len(names))]
    typed = split.select(*line, "__n", *[r.alias(f"__raw{i}") for i, r in enumerate(raw)],
                         *[_typed(r, f.dataType).cast(f.dataType).alias(f.name)
                           for r, f in zip(raw, schema.fields)])
    bad = F.array(*[F.col(f"__raw{i}").isNotNull() & F.col(f"`{n}`").isNull()
                    for i, n in enumerate(names)])
    first_bad = F.array_position(bad, True)
    reason = (F.when(F.col("__n") != len(names), F.lit("field_count"))
              .when(first_bad > 0, F.concat(F.lit("bad_value:"),
                                            F.element_at(F.array(*[F.lit(n) for n in names]),
                                                         first_bad.cast("int")))))
    parsed = F.struct(*[F.col(c) for c in line], *[F.col(f"`{n}`") for n in names],
                      reason.alias("reason"))
    # One struct per line through a generator: filters on the parsed fields
    # then stay above it instead of being rewritten into the per-field
    # expressions, so each line is split and typed exactly once.
    return typed.select(F.inline(F.array(parsed)))


def accept_lines(parsed: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined lines) of the latest delivery of each file.

    ``headers`` has one row per delivery; a file whose latest delivery has a wrong or no header
    has no accepted row, whatever earlier deliveries held. Accepted rows carry file_name,
    line_no, landed_at and the typed fields; quarantined lines carry file_name, line_no,
    landed_at, reason ('bad_header' before any other) and the text.
    """
    latest = headers.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"), F.max_by("header_ok", "landed_at").alias("header_ok"))
    current = parsed.join(latest, ["file_name", "landed_at"])
    header_ok = F.coalesce("header_ok", F.lit(False))
    accepted = current.where(header_ok & F.col("reason").isNull()).select(
        "file_name", "line_no", "landed_at",
        *[c for c in parsed.columns if c not in ("file_name", "line_no", "landed_at", "text", "reason")])
    rejected = current.where(~header_ok | F.col("reason").isNotNull()).select(
        "file_name", "line_no", "landed_at",
        F.when(~header_ok, "bad_header").otherwise(F.col("reason")).alias("reason"), "text")
    return accepted, rejected


def ingest_lines(lines: DataFrame, schema: T.StructType = FLOW_SCHEMA
                 ) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined lines) of the latest deliveries, see ``accept_lines``."""
    return accept_lines(parse_lines(lines, schema), delivery_headers(lines, schema))


def quality_report(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per file: capture date, deliveries, first and last landing, and
    for the latest delivery its data, blank, accepted and rejected lines and
    the lag from the capture date to the last landing, in hours."""
    per_file = lines.groupBy("file_name").agg(
        F.countDistinct("landed_at").cast("int").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    latest = latest_deliveries(lines).groupBy("file_name").agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
        F.count_if((F.col("line_no") > 1) & (without_line_end(F.col("text")) == "")).alias(
            "blank_lines"))
    acc = accepted.groupBy("file_name").agg(F.count(F.lit(1)).alias("accepted"))
    out = per_file.join(latest, "file_name", "left").join(acc, "file_name", "left")
    cap = capture_date(F.col("file_name"))
    last = F.col("last_landed_at").cast("timestamp_ntz")
    # clock readings, so that no time zone's summer time moves the lag
    lag = (F.date_diff(last.cast("date"), cap) * 24 + F.hour(last) + F.minute(last) / 60
           + F.extract(F.lit("SECOND"), last).cast("double") / 3600)
    return out.select(
        "file_name", cap.alias("capture_date"), "deliveries",
        F.col("first_landed_at").cast("timestamp_ntz").alias("first_landed_at"),
        last.alias("last_landed_at"),
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("blank_lines", F.lit(0)).cast("long").alias("blank_lines"),
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        (F.coalesce("data_lines", F.lit(0)) - F.coalesce("blank_lines", F.lit(0))
         - F.coalesce("accepted", F.lit(0))).cast("long").alias("rejected"),
        lag.cast("double").alias("lag_hours"))


def passed_exports(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Lines of all exports but those that failed their check.

    An export that nobody announced has no verdict and passes: its lines are still parsed and
    quarantined one by one.
    """
    failed = verdicts.where(~F.col("ok")).select("file_name")
    return lines.join(failed, "file_name", "left_anti")
