"""WARC processing tests. All records, including the deliberately corrupted ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import uuid
import zlib

import pytest

from tests.llm.corpora import create_df
from tests.support import collect_sorted_rows, write_files
from wayfold.llm.warc import derive_records
from wayfold.llm.warc_files import read_archives, write_archives
from wayfold.llm.web_pages import read_page

SAMPLE_HTML = (
    "<!DOCTYPE html><title>T &amp; U</title><script>var t='</p>';</script><!-- <p>no -->"
    "<h1 class='a>b'>Café</h1><p>1 < 2, <B>bo</B>ld\n text<br><a href='/x?a&amp;b'>link</a>"
)
EXPECTED_TEXT = "Café\n1 < 2, bold text\nlink"


def sha1_digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_response_record(
    payload, http_headers="Content-Type: text/html", kind="response", declared=None
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    warc_header = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:test:1>\r\n"
        "WARC-Date: 2020-01-02T03:04:05Z\r\nWARC-Target-URI: http://example.org/ä\r\n"
        f"WARC-Payload-Digest: {declared or sha1_digest(payload)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse(record):
    warc_header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    block = rest[: int(fields["Content-Length"])]
    assert warc_header.startswith(b"WARC/1.1\r\n") and rest == block + b"\r\n\r\n"
    assert fields["WARC-Block-Digest"] == sha1_digest(block)
    return fields, block


def run_derive_records(spark, records):
    return derive_records(
        create_df(spark, list(enumerate(records)), "number long, record binary")
    )


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    http_headers = (
        "Content-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n\tSecure"
    )
    first, second = (
        run_derive_records(
            spark, [build_response_record(SAMPLE_HTML.encode(), http_headers)] * 2
        )
        .drop("number")
        .collect()
    )
    assert first == second and first["a.b"] == first["source"] == "extra"
    (metadata, envelope), (conversion, text) = parse(first.metadata_record), parse(
        first[-1]
    )
    for kind, fields in {"metadata": metadata, "conversion": conversion}.items():
        expected_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind}:<urn:test:1>")
        assert (fields["WARC-Type"], fields["WARC-Record-ID"]) == (
            kind,
            f"<{expected_id.urn}>",
        )
        assert fields["WARC-Refers-To"] == "<urn:test:1>"
        assert fields["WARC-Target-URI"] == "http://example.org/ä"
        assert fields["WARC-Date"] == "2020-01-02T03:04:05Z"
    assert metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    assert text.decode() == first.plain_text == EXPECTED_TEXT

    envelope = json.loads(envelope)["Envelope"]
    response_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert len(envelope["WARC-Header-Metadata"]) == 6
    assert [field["value"] for field in response_metadata["Headers"]] == [
        "text/html",
        "a=1",
        "b=2; Secure",
    ]
    assert (
        response_metadata["Entity-Digest"]
        == first.payload_digest
        == sha1_digest(SAMPLE_HTML.encode())
    )
    assert response_metadata["Response-Message"] == {
        "Version": "HTTP/1.1",
        "Status": "200",
        "Reason": "OK",
    }
    assert response_metadata["HTML-Metadata"] == {
        "Head": {"Title": "T & U"},
        "Links": [{"path": "A@/href", "url": "/x?a&b"}],
    }


def test_assigns_status_to_every_edge_case_record(spark):
    compressed = gzip.compress(SAMPLE_HTML.encode())
    long_text = "word " * 400_000 + "end"
    chunked = b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    gzip_headers = "Content-Type: text/html\r\nContent-Encoding: gzip"
    latin1_header = "content-type: text/plain; charset=latin-1"
    cases = [
        (
            build_response_record(
                chunked, f"{gzip_headers}\r\nTransfer-Encoding: chunked"
            ),
            "converted",
            EXPECTED_TEXT,
        ),
        (build_response_record(b"caf\xe9 <b>", latin1_header), "converted", "café <b>"),
        (build_response_record(b"<meta charset=nonsense>\xff"), "converted", "�"),
        (build_response_record(f"<p>{long_text}".encode()), "converted", long_text),
        (build_response_record(b""), "converted", ""),
        (build_response_record(b"x", declared=sha1_digest(b"y")), "converted", "x"),
        (build_response_record(compressed[:-9], gzip_headers), "undecodable", None),
        (
            build_response_record(b"\x89PNG\r\n\r\n\xff", "Content-Type: image/png"),
            "not_text",
            None,
        ),
        (build_response_record(b"x", kind="request"), "not_response", None),
        *[
            (malformed, "malformed", None)
            for malformed in (
                build_response_record(b"cut off")[:-8],
                b"junk",
                b"",
                None,
            )
        ],
    ]
    result = (
        run_derive_records(spark, [record for record, *_ in cases])
        .orderBy("number")
        .collect()
    )
    assert [(row.status, row.plain_text) for row in result] == [
        case[1:] for case in cases
    ]
    assert [row.number for row in result[:9] if not row.digests_match] == [5]
    assert [row.number for row in result if row.metadata_record] == list(range(8))
    assert [row.number for row in result if row.conversion_record] == list(range(6))


@pytest.mark.parametrize(
    "opening", ["<a b='", "<!--", "<script>", "<", "<a =", "<title "]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    assert (
        read_page(b"seen " + opening.encode() * 200_001, "text/html", "")["text"][:4]
        == "seen"
    )


@pytest.mark.parametrize("window_bits", [15, 9, -15, 31])
def test_decompresses_deflate_with_zlib_gzip_or_no_header(window_bits):
    compressed = zlib.compress(SAMPLE_HTML.encode(), wbits=window_bits)
    assert read_page(compressed, "text/html", "deflate")["text"] == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("declared", "actual", "text"),
    [("ISO-8859-1", "cp1252", "“5 €”"), ("GB2312", "gbk", "漢字")],
)
def test_charset_decoding_matches_browsers(declared, actual, text):
    assert (
        read_page(text.encode(actual), f"text/html; charset={declared}", "")["text"]
        == text
    )


def test_archive_write_read_round_trip(spark, tmp_path):
    derived_df = run_derive_records(
        spark,
        [None, *[build_response_record(b"WARC/1.0\r\n\r\n%d" % n) for n in range(20)]],
    )
    written_df = write_archives(
        derived_df, "conversion_record", f"{tmp_path}/wet", "warc.wet"
    )
    assert sum(count for _, count in collect_sorted_rows(written_df)) == 20
    expected = collect_sorted_rows(derived_df, "conversion_record")[1:]
    assert (
        collect_sorted_rows(read_archives(spark, f"{tmp_path}/wet"), "record")
        == expected
    )
    with pytest.raises(FileExistsError):
        write_archives(derived_df, "metadata_record", f"{tmp_path}/wet")


def test_reports_corrupt_archive_data_as_malformed(spark, tmp_path):
    record = build_response_record(b"sound")
    files = {
        "a": record + b"junk\n" + record + record[:-7],
        "b.gz": gzip.compress(record)[:40],
    }
    derived_df = derive_records(
        read_archives(spark, write_files(tmp_path, files | {"c": b""}))
    )
    statuses = [
        status
        for *_, status in collect_sorted_rows(derived_df, "file", "number", "status")
    ]
    assert statuses == ["converted", "malformed", "converted", "malformed", "malformed"]


def test_truncated_record_does_not_drop_subsequent_records(spark, tmp_path):
    valid_records = [build_response_record(b"sound %d" % n) for n in range(4)]
    large_record = build_response_record(b"x" * 700)
    corrupt_records = [
        *[large_record[:-missing_bytes] for missing_bytes in (5, 9, 30, 400, 650)],
        large_record[: large_record.index(b"WARC-Date")],
        large_record.replace(b"Content-Length: ", b"Content-Length: 9999999"),
    ]
    files = {
        str(index): b"".join([corrupt, *valid_records])
        for index, corrupt in enumerate(corrupt_records)
    }
    files |= {f"{name}.gz": gzip.compress(content) for name, content in files.items()}
    records_df = read_archives(spark, write_files(tmp_path, files))
    expected = [
        record
        for corrupt in corrupt_records
        for record in [corrupt, *valid_records] * 2
    ]
    assert [
        record
        for *_, record in collect_sorted_rows(records_df, "file", "number", "record")
    ] == expected


def test_accepts_nonstandard_record_terminators(spark, tmp_path):
    record = build_response_record(b"an archive about archives\r\nWARC/1.0\r\n\r\nend")
    content = b"".join(
        record[:-4] + terminator for terminator in (b"\n\n", b"\r\n", b"", b"\n", b"")
    )
    records_df = read_archives(spark, write_files(tmp_path, {"a": content}))
    assert collect_sorted_rows(records_df, "record") == [(record,)] * 5


def test_empty_input_returns_no_rows(spark):
    assert run_derive_records(spark, []).collect() == []
