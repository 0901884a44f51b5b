"""Write web pages to WARC archives and read archives, including segmented records."""

import gzip
import string
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.errors import SettingsError
from tallystar.llm import warc_format
from tallystar.llm.arrays import split_batches_by_size
from tallystar.llm.columns import null_as_empty
from tallystar.llm.steps import shuffle_cleanup_scope, materialize_step
from tallystar.operators.joins import lookup_join
from tallystar.sources.paths import StoragePath

# Records are bundled into rows of this size so that maxRecordsPerFile bounds the file size.
_BUNDLE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 1 << 20,
    chunk_bytes: int = 4096,
    file_size_mb: int = 64,
) -> None:
    """Write a WARC record for each ``page_id``, ``url``, ``html`` row to a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    a response record and the rest get revisit records. A response is a chunked HTTP message. Data
    beyond ``segment_bytes`` goes into continuation records, possibly in another file. Files are
    ``.warc.gz`` with one gzip member per record. They are written through Spark's commit protocol,
    so a failed task leaves no partial output.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. Spaces, control and
    non-ASCII characters in a url are percent-encoded. A null id is omitted from the header and
    sorts last; ties are broken by the smallest url. Duplicate rows each get a record. Other columns
    are ignored. Empty input produces an archive with no records.
    """
    if min(segment_bytes, chunk_bytes, file_size_mb) < 1:
        raise SettingsError("segments, chunks and files need a size above 0")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in split_batches_by_size(batches, "payload", _BATCH_BYTES)
            for capture in batch.to_pylist()
            for record in _serialize_capture(capture, date, segment_bytes, chunk_bytes)
        )
        for bundle in _bundle_records(records):
            yield pa.record_batch({"bundle": [bundle]})

    payload = null_as_empty("html").cast("binary").alias("payload")
    df = pages.select(F.col("page_id").cast("long"), "url", payload)
    df = df.withColumn("digest", F.sha2("payload", 256))
    is_large = F.length("payload") >= min_revisit_bytes
    numbered = df.withColumn("number", F.monotonically_increasing_id())
    metadata = materialize_step(numbered.where(is_large).drop("payload"))
    captures = (
        _deduplicate_by_digest(df.where(is_large), "payload")
        .unionByName(_find_revisits(metadata.rows), allowMissingColumns=True)
        .unionByName(numbered.where(~is_large))
    )
    bundles = captures.mapInArrow(encode, "bundle binary").select(
        F.col("bundle").cast("string")
    )
    with shuffle_cleanup_scope(pages.sparkSession):
        bundles.write.option("maxRecordsPerFile", file_size_mb).text(
            output_dir, "none", lineSep="\0"
        )
    metadata.discard()
    root = StoragePath(pages.sparkSession, output_dir)
    for part_file in root.matches("part-*.txt"):
        (root / part_file).move_to(root / f"{part_file.removesuffix('.txt')}.warc.gz")


def _deduplicate_by_digest(df: DataFrame, value_column: str) -> DataFrame:
    """Keep one row per digest, ordered by ``page_id`` (nulls last) and then ``url``.

    Uses an aggregate instead of a window so that duplicates are combined before the shuffle.
    """
    first = F.min(
        F.struct(F.isnull("page_id").alias("is_last"), "page_id", "url", value_column)
    )
    deduplicated = df.groupBy("digest").agg(first.alias("first"))
    return deduplicated.select("digest", "first.*").drop("is_last")


def _find_revisits(metadata: DataFrame) -> DataFrame:
    originals = _deduplicate_by_digest(metadata, "number").selectExpr(
        "digest", "number AS original"
    )
    is_duplicate = F.col("number") != F.col("original")
    return lookup_join(metadata, originals, "digest", where=is_duplicate).drop(
        "original"
    )


def _serialize_capture(
    capture: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterable[bytes]:
    """Serialize a capture as a revisit record or a possibly segmented response record.

    An original has a null ``number``, so revisits can derive its record id from the digest.
    """
    digest = capture["digest"]
    number = capture["number"]
    payload = capture["payload"]
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": warc_format.record_id(
            f"{date}/{digest}" if number is None else f"{date}/{digest}/{number}"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            capture["url"] or "about:blank", safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": capture["page_id"],
    }
    if payload is None:
        fields["WARC-Profile"] = warc_format.IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = warc_format.record_id(f"{date}/{digest}")
        return [warc_format.serialize_record(fields)]
    fields["Content-Type"] = warc_format.HTTP_RESPONSE_CONTENT_TYPE
    message = warc_format.build_http_response(payload, chunk_bytes)
    return warc_format.segment_record(fields, message, segment_bytes)


def _bundle_records(records: Iterable[bytes]) -> Iterator[bytes]:
    """Yield bundles of concatenated gzip members, each with its trailing zero byte removed.

    The text writer restores that byte as the line separator. A gzip member ends with the most
    significant byte of its uncompressed size; if that is nonzero, an empty member is appended.
    """

    def finalize(bundle: bytearray) -> bytes:
        return bytes(bundle + gzip.compress(b"", mtime=0) if bundle[-1] else bundle)[
            :-1
        ]

    bundle = bytearray()
    for record in records:
        bundle += gzip.compress(record, compresslevel=6, mtime=0)
        if len(bundle) >= _BUNDLE_BYTES:
            yield finalize(bundle)
            bundle.clear()
    if bundle:
        yield finalize(bundle)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files into one row per logical record.

    Each file must be under 2 GB. Segments are grouped by origin id across files and concatenated in
    segment order; only segments are shuffled. ``payload`` is the dechunked body for HTTP messages
    and the raw block for other records. The remaining columns are ``record_id``, ``record_type``,
    ``page_id``, ``url``, ``refers_to_record``, ``fields`` (all headers), ``file`` and ``problem``,
    which is null for valid records. Invalid records have a null payload and one of these problems:

    - ``missing_segment``: the first, last or an intermediate segment is missing.
    - ``conflicting_segments``: different segments share a number. Exact duplicates count once.
    - ``wrong_total_length``: the combined length differs from the total in the last segment.
    - ``broken_framing``: the HTTP headers or chunks are malformed.
    - ``damaged_file``: a placeholder row for the unreadable remainder of a file.
    """
    files = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    raw = materialize_step(
        files.select("path", "content").mapInArrow(
            _parse_archives, "file string, fields map<string, string>, block binary"
        )
    ).rows
    fields = F.col("fields")
    is_segment = fields["warc-segment-number"].isNotNull()
    unsegmented = raw.where(~is_segment).withColumn(
        "problem", F.when(fields.isNull(), "damaged_file")
    )

    @F.arrow_udf("binary")
    def extract_payloads(blocks: pa.Array, http_flags: pa.Array) -> pa.Array:
        payloads = (
            (
                warc_format.extract_http_payload(block.as_py())
                if is_http.as_py()
                else block.as_py()
            )
            for block, is_http in zip(blocks, http_flags)
        )
        return pa.array(payloads, pa.binary(), size=len(blocks))

    is_http = fields["content-type"].ilike("application/http%") & (
        F.length("block") > 0
    )
    return (
        unsegmented.unionByName(_reassemble_segments(raw.where(is_segment)))
        .withColumn("payload", extract_payloads("block", is_http))
        .select(
            fields["warc-record-id"].alias("record_id"),
            fields["warc-type"].alias("record_type"),
            fields["page-id"].try_cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-refers-to"].alias("refers_to_record"),
            "payload",
            "fields",
            "file",
            F.coalesce("problem", F.when(F.isnull("payload"), "broken_framing")).alias(
                "problem"
            ),
        )
    )


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for fields, block in warc_format.iter_records(content.as_py()):
                    rows.append({"file": path, "fields": fields, "block": block})
                    buffered_bytes += len(block) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
                rows.append({"file": path})
    yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into logical records and flag incomplete or inconsistent ones.

    Each group holds a single record, so it is no larger than its output row.
    """
    fields, parts = F.col("fields"), F.col("parts")
    number = fields["warc-segment-number"].try_cast("int").alias("number")
    # Cast blocks to strings so that duplicate segments combine before the shuffle and all segments
    # are concatenated in one pass. The binary/string round trip preserves the bytes.
    segment = F.struct(number, F.col("block").cast("string").alias("block"))
    numbers = F.array_distinct(parts["number"])
    is_complete = numbers.eqNullSafe(
        F.sequence(F.lit(1), F.size(numbers))
    ) & F.isnotnull("total")
    problem = (
        F.when(~is_complete, "missing_segment")
        .when(F.size(numbers) < F.size(parts), "conflicting_segments")
        .when(F.length("block") != F.col("total"), "wrong_total_length")
    )
    return (
        segments.groupBy(
            F.coalesce(fields["warc-segment-origin-id"], fields["warc-record-id"])
        )
        .agg(
            F.min_by(F.struct("file", fields), number).alias("first"),
            F.sort_array(F.collect_set(segment)).alias("parts"),
            F.max(fields["warc-segment-total-length"].try_cast("long")).alias("total"),
        )
        .withColumn("block", F.array_join(parts["block"], "").cast("binary"))
        .withColumn("problem", problem)
        .select(
            "first.*",
            F.when(F.isnull("problem"), F.col("block")).alias("block"),
            "problem",
        )
    )


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited_columns`` from the response it references.

    The response's page id is added as ``refers_to``. These columns are null if the response is not
    in ``records``. Other rows are unchanged and get a null ``refers_to``.
    """
    records = materialize_step(records).rows
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    original = F.struct("page_id", *inherited_columns).alias("_original")
    responses = records.where(F.col("record_type") == "response").dropDuplicates(
        ["record_id"]
    )
    responses = responses.select(F.col("record_id").alias("refers_to_record"), original)
    inherited_values = {name: F.col("_original")[name] for name in inherited_columns}
    revisits = (
        lookup_join(records.where(is_revisit), responses, "refers_to_record", "left")
        .withColumns(inherited_values | {"refers_to": F.col("_original.page_id")})
        .drop("_original")
    )
    non_revisits = records.where(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    return non_revisits.unionByName(revisits)
