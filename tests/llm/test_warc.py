"""WARC files round-trip exactly, including payloads that look like WARC records."""

import gzip
import re

import pytest

from ledgerloom.llm.warc_format import serialize_record
from ledgerloom.llm.warc_reader import UNREADABLE, read_warc
from ledgerloom.llm.warc_writer import write_warc
from tests.llm.support import table
from tests.support import collect_sorted_rows

SCHEMA = "page_id bigint, url string, html string"
# A synthetic, well-formed record, repeated inside payloads to create false record boundaries.
DECOY_RECORD = serialize_record({"WARC-Type": "decoy"}, b"not real", compress=False)


def resource(content, compress=False):
    return serialize_record({"WARC-Type": "resource"}, content, compress)


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_stores_large_duplicates_as_revisits(spark, tmp_path, compress):
    large = "é" * 500
    small = "x" * 999
    nested_warc = DECOY_RECORD.decode() * 40 + "\r\n\r\nWARC/1.1\r\n"
    responses = [
        (None, None, large),
        (4, "http://a.example/ü\r\nX: 1", large),
        (5, "", small),
    ]
    responses += [(6, None, small), (7, None, None), (8, None, ""), (8, None, "")]
    responses += [(9, None, nested_warc), (10, None, "long " * 50_000)]
    revisits = [(1, "http://b.example", large), (2, None, large), (2, None, large)]
    output_dir = tmp_path / "my archives"
    write_warc(
        table(spark, SCHEMA, revisits + responses), str(output_dir), compress=compress
    )
    records = read_warc(spark, str(output_dir), split_bytes=40_000).collect()

    def filter_by_type(record_type):
        matching = [record for record in records if record.record_type == record_type]
        return sorted(matching, key=lambda record: int(record.fields.get("page-id", 0)))

    assert len(records) == len(responses + revisits)
    assert [record.payload.decode() for record in filter_by_type("response")] == [
        page[2] or "" for page in responses
    ]
    original_headers = filter_by_type("response")[1].fields
    assert original_headers["warc-target-uri"] == "http://a.example/%C3%BC%0D%0AX:%201"
    assert [record.fields["page-id"] for record in filter_by_type("revisit")] == [
        "1",
        "2",
        "2",
    ]
    for revisit in filter_by_type("revisit"):
        assert revisit.payload == b""
        assert revisit.fields["warc-refers-to"] == original_headers["warc-record-id"]
        assert (
            revisit.fields["warc-payload-digest"]
            == original_headers["warc-payload-digest"]
        )
    for path in output_dir.iterdir():
        assert re.fullmatch(r"part-\d+\.warc" + r"\.gz" * compress, path.name)


@pytest.mark.parametrize("split_bytes", [61, 100_000])
def test_reader_ignores_embedded_records_and_reports_corruption(
    spark, tmp_path, split_bytes
):
    # The last decoy ends at the same offset as its enclosing record, so a real record follows it.
    payloads = [
        b"first",
        DECOY_RECORD * 3 + DECOY_RECORD[:-4],
        b"",
        gzip.compress(DECOY_RECORD) * 3,
        b"last",
    ]
    uncompressed = b"".join(map(resource, payloads))
    files = {
        "plain.warc": uncompressed,
        "stored.warc.gz": b"".join(
            gzip.compress(resource(payload), 0) for payload in payloads
        ),
        "cut.warc": uncompressed[:-9],
        "cut.warc.gz": resource(b"first", True) + resource(b"last", True)[:-3],
        "junk.warc": b"junk" + uncompressed,
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_warc(spark, str(tmp_path), split_bytes).drop("fields")

    records_by_file = {name: [] for name in files}
    for path, _, record_type, payload in collect_sorted_rows(records_df):
        records_by_file[path.rsplit("/", 1)[1]].append(
            payload if record_type == "resource" else record_type
        )
    assert records_by_file == {
        "plain.warc": payloads,
        "stored.warc.gz": payloads,
        "cut.warc": [*payloads[:-1], UNREADABLE],
        "cut.warc.gz": [b"first", UNREADABLE],
        "junk.warc": [UNREADABLE],
        "empty.warc": [],
    }


def test_empty_input_writes_no_records_and_existing_directory_is_rejected(
    spark, tmp_path
):
    pages_df = table(spark, SCHEMA, [])
    output_dir = str(tmp_path / "new")
    write_warc(pages_df, output_dir)
    assert collect_sorted_rows(read_warc(spark, output_dir)) == []
    with pytest.raises(OSError, match="new folder"):
        write_warc(pages_df, output_dir)
