"""WARC writer that deduplicates page payloads using revisit records."""

import base64
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import prepare_for_python_udf, sanitize_text
from ledgerloom.llm.joins import checkpoint_and_broadcast_if_small
from ledgerloom.llm.task_files import locate
from ledgerloom.llm.warc_format import IDENTICAL_PAYLOAD, serialize_record
from ledgerloom.sources import filesystem

PAGE_ID_FIELD = "Page-ID"

# Characters that are not percent-encoded in a URI.
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the full HTML in UTF-8, or empty if null. Among pages with identical payloads of
    at least ``min_revisit_bytes``, the one with the highest id is written as a response and the
    rest as revisits that refer to it. All other rows, including those with a null id, are written
    as responses. Duplicate rows are not dropped. A page without a URL uses its record id as the
    target URI. Empty input produces an empty directory.

    Each task writes one archive to a hidden temporary file and renames it on completion, so failed
    or retried tasks never duplicate records.
    """
    output_dir = filesystem.make_new_folder(pages.sparkSession, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first_row := next(rows, None)) is None:
            return
        task_context = TaskContext.get()
        fs, path = locate(output_dir)
        filename = (
            f"part-{task_context.partitionId():05}.warc{'.gz' if compress else ''}"
        )
        temp_path = f"{path}/_{filename}.{task_context.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1024**2
        ) as file:
            for page in chain([first_row], rows):
                file.write(_serialize_page(page, warc_date, compress))
        if fs.get_file_info(f"{path}/{filename}").is_file:
            # An earlier attempt already wrote the same pages, and HDFS rename does not overwrite.
            fs.delete_file(temp_path)
        else:
            fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch({"name": [filename]})

    written_files = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, "name string"
    )
    written_files.write.format("noop").mode("append").save()


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original`` to each revisit: the id and URL of the page that stores its payload."""
    sanitized = pages.select(
        F.col("page_id").cast("bigint"), "url", sanitize_text("html")
    )
    payload = F.col("html").cast("binary")
    hashed = prepare_for_python_udf(sanitized).select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    originals = (
        hashed.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.min("page_id").alias("least"),
        )
        .filter(F.col("least") < F.col("original.page_id"))
        .drop("least")
    )
    originals = checkpoint_and_broadcast_if_small(
        originals, 64 + F.zeroifnull(F.octet_length("original.url"))
    )
    is_revisit = F.col("page_id") < F.col("original.page_id")
    joined = hashed.join(originals, "digest", "left")
    return joined.withColumn("original", F.when(is_revisit, F.col("original")))


def _serialize_page(page: dict, warc_date: str, compress: bool) -> bytes:
    record_id, uri = _record_id_and_uri(page, page["digest"])
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = str(page["page_id"])
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    )
    if not page["original"]:
        return serialize_record(fields, http_header + page["payload"], compress)
    original_id, original_uri = _record_id_and_uri(page["original"], page["digest"])
    fields |= {
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": f"<{original_id}>",
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": warc_date,
    }
    return serialize_record(fields, http_header, compress)


def _record_id_and_uri(page: dict, digest: bytes) -> tuple[str, str]:
    """Return a page's record id and target URI. Both are deterministic across tasks."""
    record_key = f"{page['url']} {page['page_id']} {digest.hex()}"
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn
    return record_id, quote(page["url"] or record_id, safe=_URI_SAFE_CHARS)
