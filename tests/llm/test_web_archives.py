"""Tests for web archive round trips and reading third-party packages, using synthetic pages."""

import base64
import gzip
import hashlib
import json
import zipfile
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from changescore.llm import web_archives
from changescore.llm.corpus import materialize
from changescore.llm.zip_directory import list_members, iter_member_chunks
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, table

PAGE_SCHEMA = "page_id bigint, url string, html string"


def read(packages_df):
    records_df = web_archives.read_records(web_archives.locate_records(packages_df))
    return web_archives.resolve_revisits(materialize(records_df, "records")).collect()


def make_external_record(name):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n http://example.org/{name}"
    return f"{header}\r\nContent-Length: {len(name)}\r\n\r\n{name}\r\n\r\n".encode()


@pytest.mark.parametrize("revisit_bytes", [0, 4])
def test_pages_round_trip_with_duplicates_stored_as_revisits(
    spark, tmp_path, revisit_bytes
):
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    htmls = [
        *EDGE_CASE_TEXTS,
        embedded_header,
        " ".join(generate_words(Random(0), 100_000)),
    ] * 2
    rows = [
        (page_id - 3, f"https://www.example.com/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    pages_df = table(spark, rows, PAGE_SCHEMA)
    actual = read(
        web_archives.write_packages(
            pages_df, str(tmp_path), revisit_bytes, package_bytes=1500
        )
    )

    expected, first_id_by_payload = [], {}
    for page_id, url, html in rows:
        payload = (html or "").encode()
        refers_to = (
            first_id_by_payload.get(payload) if len(payload) >= revisit_bytes else None
        )
        first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                url,
                payload,
                digest,
                "response" if refers_to is None else "revisit",
                refers_to,
            )
        )
    columns = [
        "page_id",
        "url",
        "payload",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert sorted(tuple(row[name] for name in columns) for row in actual) == expected

    package_paths = list(tmp_path.glob("packages/*.wacz"))
    assert len(package_paths) > 4
    with zipfile.ZipFile(package_paths[0]) as package:
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )


def test_drops_null_and_duplicate_ids_and_escapes_urls(spark, tmp_path):
    rows = [
        (1, None, "a"),
        (1, None, "a"),
        (None, "u", "b"),
        (2, "http://é/a {b\r\nWARC-Type: x", "c"),
        (3, "", "d"),
    ]
    actual = read(
        web_archives.write_packages(table(spark, rows, PAGE_SCHEMA), str(tmp_path))
    )
    assert sorted((row.page_id, row.url, row.record_type) for row in actual) == [
        (1, None, "response"),
        (2, "http://é/a%20{b%0D%0AWARC-Type:%20x", "response"),
        (3, "", "response"),
    ]


def test_empty_input_writes_no_packages(spark, tmp_path):
    assert (
        read(web_archives.write_packages(table(spark, [], PAGE_SCHEMA), str(tmp_path)))
        == []
    )


def test_reads_external_packages_with_and_without_index(spark, tmp_path):
    compressed = gzip.compress(make_external_record("a"))
    entry = json.dumps(
        {"offset": "0", "length": str(len(compressed)), "filename": "indexed.warc.gz"}
    )
    with zipfile.ZipFile(tmp_path / "a crawl.wacz", "w") as package:
        package.writestr(
            "indexes/index.cdx.gz",
            gzip.compress(f"!meta 0 {{}}\nkey 2024 {entry}".encode()),
        )
        package.writestr("archive/indexed.warc.gz", compressed)
        package.writestr(
            "archive/plain.warc", make_external_record("b") + make_external_record("cc")
        )
        package.writestr(
            "archive/bare.warc.gz",
            b"".join(
                gzip.compress(make_external_record(record_name)) for record_name in "de"
            ),
        )
    actual = read(web_archives.find_packages(spark, f"{tmp_path}/*.wacz"))
    expected = [
        (f"http://example.org/{name}", name.encode())
        for name in ("a", "b", "cc", "d", "e")
    ]
    assert sorted((row.url, row.payload) for row in actual) == expected


def test_rejects_deflated_archive(spark, tmp_path):
    with zipfile.ZipFile(
        tmp_path / "squeezed.zip", "w", zipfile.ZIP_DEFLATED
    ) as package:
        package.writestr("data.warc", make_external_record("a"))
    with pytest.raises(PythonException, match="cannot be read by range"):
        read(web_archives.find_packages(spark, f"{tmp_path}/*.zip"))


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 10])
def test_zip_directory_parser_matches_standard_library(
    tmp_path, monkeypatch, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "empty": b"",
        "stored/é": Random(0).randbytes(3 << 20),
        "deflated": b"ab" * 9000,
        "end": b"x",
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.comment = b"PK\x05\x06" + bytes(40)
        for name, content in contents.items():
            archive.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "deflated" else zipfile.ZIP_STORED,
            )
    data = (tmp_path / "a.zip").read_bytes()
    assert (b"PK\x06\x06" in data[-200:]) == (zip64_from == 10)
    file = pa.BufferReader(data)
    assert {
        member.name: b"".join(iter_member_chunks(file, member))
        for member in list_members(file)
    } == contents
    for corrupt_data in (b"", data[:-70], data[100:]):
        with pytest.raises(ValueError):
            list(list_members(pa.BufferReader(corrupt_data)))
