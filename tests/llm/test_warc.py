import base64
import gzip
import hashlib
import re
from collections import Counter

import pytest

from tabloom.llm.queries import archive_round_trip
from tabloom.llm.warc import (
    Archive,
    archive,
    archive_pages,
    archive_records,
    read_warc_files,
    write_warc_files,
)
from tests.llm.corpus import collect_multiset, documents, write_tables

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
# Synthetic pages, including a payload that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    *((i, f"https://example.org/{i}", "<p>Not found</p>") for i in range(40)),
    (50, "https://example.org/é 名", "<p>Ünïcode 🙂\x00</p>"),
    (
        51,
        "https://example.org/\r\nWARC-Type: revisit\r\n\r\n",
        "\r\n\r\nWARC/1.1\r\nPage-ID: 7\r\n\r\n",
    ),
    (52, None, None),
    (53, "", ""),
    (54, "https://example.org/long", "long " * 400_000),
    (55, "https://example.org/twice", "twice"),
    (55, "https://example.org/twice", "twice"),
    (None, "https://example.org/nameless", "twice"),
]


def test_round_trip_matches_hashlib(spark, tmp_path):
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        response_id = max(
            other_id
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    report = archive_round_trip(
        spark, write_tables(tmp_path, pages=documents(spark, PAGES, PAGE_SCHEMA))
    )
    assert collect_multiset(report.drop("record_bytes")) == expected


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    return archive_pages(
        documents(spark, PAGES, PAGE_SCHEMA), str(tmp_path_factory.mktemp("archive")), 6
    )


def test_payloads_are_deduplicated_and_records_are_well_formed(archived):
    assert collect_multiset(archived.payloads(), "payload") == Counter(
        {((html or "").encode(),) for *_, html in PAGES}
    )
    type_counts = Counter()
    response_ids = set()
    referenced_ids = set()
    for row in archived.records().collect():
        header, block = bytes(row.record).split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        type_counts[fields["WARC-Type"]] += 1
        if fields["WARC-Type"] == "response":
            assert block.split(b"\r\n\r\n", 1)[1][:-4] == row.payload
            response_ids.add(fields["WARC-Record-ID"])
        else:
            referenced_ids.add(fields["WARC-Refers-To"])
    assert (
        type_counts == {"response": 9, "revisit": 39}
        and len(referenced_ids) == 1
        and referenced_ids < response_ids
    )


@pytest.mark.parametrize("compress", [False, True])
def test_file_round_trip_and_rearchiving_preserve_record_bytes(
    spark, tmp_path, archived, compress
):
    write_warc_files(
        archived.records(),
        str(tmp_path / "files"),
        records_per_file=7,
        compress=compress,
    )
    external_record = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length:  3\r\n\r\n\xff\x00\xfe\r\n\r\n"
    (tmp_path / "files" / "foreign.warc.gz").write_bytes(
        gzip.compress(external_record) * 2
    )
    rearchived = archive_records(
        read_warc_files(spark, str(tmp_path / "files")), str(tmp_path / "again")
    )
    assert collect_multiset(rearchived.records(), "record") == collect_multiset(
        archived.records(), "record"
    ) + Counter({(external_record,): 2})


@pytest.mark.parametrize("complaint", ["does not match", "is missing"])
def test_corrupted_archive_raises(spark, tmp_path, archived, complaint):
    altered_df = archived.payloads().selectExpr(
        "address", "concat(payload, X'00') AS payload"
    )
    corrupted_df = (
        altered_df
        if complaint == "does not match"
        else archived.payloads().where("length(payload) != 5")
    )
    corrupted_df.write.parquet(str(tmp_path / "payloads"))
    archived.heads().write.parquet(str(tmp_path / "heads"))
    with pytest.raises(Exception, match=complaint):
        Archive(spark, str(tmp_path)).records().collect()


def test_content_address_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "_address", lambda payload: payload.substr(1, 1))
    with pytest.raises(Exception, match="colliding"):
        archive_pages(documents(spark, PAGES, PAGE_SCHEMA), str(tmp_path))


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 30\r\n\r\nshort")
    with pytest.raises(Exception, match="cut-off"):
        read_warc_files(spark, str(tmp_path)).collect()
