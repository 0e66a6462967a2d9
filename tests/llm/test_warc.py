import gzip
import hashlib
import random
import uuid
import zlib
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, right

from starsift.llm.arc import read_arc
from starsift.llm.warc import REVISIT_PROFILE, convert_arc, read_warc
from tests.support import settings

# All archives in this module are synthetic, and some are intentionally corrupted.
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HTML_BODY = b"<p>" + b"shared " * 20 + b"</p>"
# Larger than one chunk, and contains lines that resemble ARC and WARC record headers.
BINARY_PAYLOAD = (
    b"\n\nhttp://x/ 1.1.1.1 20010101000000 a/b 3\nWARC/1.1\r\n\r\n"
    + random.Random(21).randbytes(2_500_000)
)


def record(url, date, block, media_type="text/html", further=""):
    return (
        f"{url} 192.0.2.7 {date} {media_type}{further} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def parse_warc(path):
    """Return the header fields and content block of each gzip member, asserting that it holds exactly one record."""
    records, data = [], Path(path).read_bytes()
    while data:
        decompressor = zlib.decompressobj(31)
        header, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, body[int(fields["Content-Length"]) :]) == (
            "WARC/1.1",
            b"\r\n\r\n",
        )
        records.append(fields | {"block": body[:-4]})
        data = decompressor.unused_data
    return records


def digest(data):
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("old") / "100% of a crawl"
    source_dir.mkdir()
    v1_records = [
        record(
            "filedesc://one.arc",
            "19960923142103",
            b"1 0 Test\nURL IP-address ...\n",
            "text/plain",
        ),
        record(
            "http://a.example/late copy",
            "19990101000000",
            HTTP_HEADER + HTML_BODY,
            "text/html; charset=latin-1",
        ),
        record("http://a.example/binary", "199701020304", HTTP_HEADER + BINARY_PAYLOAD),
        record(
            "dns:a.example",
            "19971332000000",
            b"a.example. 60 IN A 192.0.2.7",
            "text/dns",
        ),
        record("ftp://a.example/file", "19970101000000", HTML_BODY, "no-type"),
        record("http://a.example/nothing", "19970101000000", b""),
        *(
            record(f"http://a.example/{n}/{suffix}", "19970101", HTTP_HEADER + b"x" * n)
            for n in (99, 100)
            for suffix in "ab"
        ),
    ]
    v2_fields = " 301 fac069150613 http://b.example/moved 209 two.arc"
    v2_records = [
        record(
            "filedesc://two.arc",
            "19960923142103",
            b"2 0 Test\nURL ...\n",
            "text/plain",
            " 200 - - 0 two.arc",
        ),
        record(
            "http://b.example/é",
            "19980101000000",
            b"HTTP/1.0 301 Moved\nX: y\n\n" + HTML_BODY,
            further=v2_fields,
        ),
    ]
    (source_dir / "one.arc").write_bytes(b"".join(v1_records))
    (source_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    (source_dir / "empty.arc").touch()
    return str(source_dir)


@pytest.fixture(scope="module")
def converted(spark, source, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("new") / "warc files"
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        conversion = convert_arc(spark, source, str(target_dir))
    assert sorted(row.records for row in conversion.files.collect()) == [2, 10]
    assert conversion.problems.count() == 0
    return target_dir


@pytest.fixture(scope="module")
def records(converted):
    parsed = [
        fields for path in sorted(converted.iterdir()) for fields in parse_warc(path)
    ]
    return {
        fields.get("WARC-Target-URI") or fields["WARC-Filename"][:3]: fields
        for fields in parsed
    }


def test_parses_arc_v1_and_v2_headers(spark, source):
    rows_by_url = {row.url: row for row in read_arc(spark, source).collect()}
    columns = ("version", "date", "content_type", "result_code", "checksum", "location")
    urls = ("http://a.example/late copy", "http://b.example/é")
    v1_values, v2_values = (
        [rows_by_url[url][column] for column in columns] for url in urls
    )
    assert v1_values == [
        1,
        datetime(1999, 1, 1),
        "text/html; charset=latin-1",
        None,
        None,
        None,
    ]
    assert v2_values == [
        2,
        datetime(1998, 1, 1),
        "text/html",
        "301",
        "fac069150613",
        "http://b.example/moved",
    ]
    assert rows_by_url["filedesc://two.arc"].checksum is None


def test_derives_record_types_dates_and_digests(records):
    metadata = {
        url: (fields["WARC-Type"], fields["WARC-Date"], fields["Content-Type"])
        for url, fields in records.items()
    }
    assert (
        metadata["one"]
        == metadata["two"]
        == ("warcinfo", "1996-09-23T14:21:03Z", "text/plain")
    )
    assert metadata["dns:a.example"] == ("response", "1970-01-01T00:00:00Z", "text/dns")
    assert metadata["ftp://a.example/file"] == (
        "resource",
        "1997-01-01T00:00:00Z",
        "application/octet-stream",
    )
    binary_record = records["http://a.example/binary"]
    assert (binary_record["WARC-Type"], binary_record["WARC-Date"]) == (
        "response",
        "1997-01-02T03:04:00Z",
    )
    assert (binary_record["block"], binary_record["WARC-Payload-Digest"]) == (
        HTTP_HEADER + BINARY_PAYLOAD,
        digest(BINARY_PAYLOAD),
    )
    assert binary_record["WARC-IP-Address"] == "192.0.2.7"
    assert all(
        fields["WARC-Block-Digest"] == digest(fields["block"])
        for fields in records.values()
    )


def test_duplicate_payloads_of_at_least_min_size_become_revisits_of_earliest_capture(
    records,
):
    revisits = {
        url: fields["WARC-Refers-To-Target-URI"]
        for url, fields in records.items()
        if "WARC-Profile" in fields
    }
    assert revisits == {
        "http://a.example/late%20copy": "http://b.example/é",
        "http://a.example/100/b": "http://a.example/100/a",
    }
    revisit = records["http://a.example/late%20copy"]
    assert (revisit["WARC-Type"], revisit["WARC-Profile"]) == (
        "revisit",
        REVISIT_PROFILE,
    )
    assert (revisit["block"], revisit["WARC-Payload-Digest"]) == (
        HTTP_HEADER,
        digest(HTML_BODY),
    )
    assert revisit["WARC-Refers-To"] == records["http://b.example/é"]["WARC-Record-ID"]


def test_record_ids_are_uuid5_and_conversion_is_idempotent(
    spark, source, converted, records
):
    names = [f"{row.file}#{row.position}" for row in read_arc(spark, source).collect()]
    expected = {f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>" for name in names}
    assert {fields["WARC-Record-ID"] for fields in records.values()} == expected
    original_contents = {path: path.read_bytes() for path in converted.iterdir()}
    convert_arc(spark, source, str(converted))
    assert {
        path: path.read_bytes() for path in converted.iterdir()
    } == original_contents


def test_read_warc_round_trips_every_block(spark, converted, records):
    rows = read_warc(spark, str(converted)).collect()
    assert {
        row.record_id: (row.record_type, row.refers_to, row.http_head + row.payload)
        for row in rows
    } == {
        fields["WARC-Record-ID"]: (
            fields["WARC-Type"],
            fields.get("WARC-Refers-To"),
            fields["block"],
        )
        for fields in records.values()
    }


def test_deduplicates_skewed_payload_using_custom_precedence(spark, tmp_path):
    for file_index in range(4):
        urls = [
            f"http://hot.example/{file_index}{record_index:03}"
            for record_index in range(200)
        ]
        (tmp_path / f"{file_index}.arc").write_bytes(
            b"".join(
                record(url, "20000101000000", HTTP_HEADER + HTML_BODY) for url in urls
            )
        )
    convert_arc(
        spark,
        f"{tmp_path}/*.arc",
        f"{tmp_path}/new",
        precedence=-right("url", lit(4)).cast("int"),
    )
    rows = read_warc(spark, f"{tmp_path}/new").collect()
    (response,) = (row for row in rows if row.record_type == "response")
    assert response.target_uri == "http://hot.example/3199"
    assert Counter(row.refers_to for row in rows) == {response.record_id: 799, None: 1}


def test_reports_corrupt_records_and_keeps_valid_records(spark, tmp_path):
    record_a, record_b, record_c = (
        record(f"http://{name}/", "20000101000000", HTTP_HEADER + name.encode())
        for name in "abc"
    )
    (tmp_path / "junk.arc").write_bytes(
        record_a + b"\xff\xfe no header 12\nnor this\n" + record_b + record_c[:-10]
    )
    (tmp_path / "cut.arc.gz").write_bytes(
        gzip.compress(record_c) + gzip.compress(record_a)[:-20]
    )
    conversion = convert_arc(spark, f"{tmp_path}/*.arc*", f"{tmp_path}/new")
    assert Counter(Path(row.file).name for row in conversion.problems.collect()) == {
        "junk.arc": 2,
        "cut.arc.gz": 1,
    }
    (tmp_path / "new" / "junk.warc").write_bytes(
        b"junk\nWARC/1.0\r\ncontent-length: 1\r\n\r\ny\r\n\r\n"
    )
    rows = read_warc(spark, f"{tmp_path}/new").collect()
    assert sorted(row.payload for row in rows if not row.problem) == [
        b"a",
        b"b",
        b"c",
        b"y",
    ]
    assert len(rows) == 5


def test_empty_directory_produces_no_output(spark, tmp_path, output):
    (tmp_path / "none").mkdir()
    assert (
        convert_arc(spark, f"{tmp_path}/none", output).files.count()
        == read_warc(spark, output).count()
        == 0
    )
