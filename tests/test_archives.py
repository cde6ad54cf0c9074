"""Zipped price archives made up for the test, whole and damaged."""

import io
import os
import tempfile
import zipfile

import pytest

from feed_checks import data_dir
from tidemark.plans import datasets
from tidemark.sources.prices import read_price_archive


def zipped(members, kind=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", kind) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def contents():
    """Odd headers and lines; a member with changed bytes; archives that are cut
    short, hold no CSV, are no ZIP, empty or null."""
    odd = zipped({
        "daily/abcd.csv": "\ufeff DATE ,Ticker,other, Open,high,low,close,Volume\r\n"
                          '2020-01-02, abcd,x,1,2,0.5,1.5,"1,200,300"\r\n\r\n2020-01-03,,,\r\n   \r\n2020-01-03,,,',
        "notes/": "", "notes/readme.txt": "date\n1\n",
        "daily/WXYZ.CSV": 'close,date\n"say ""5""",2020-01-02\n"5,2020-01-03\n',
        "empty.csv": "", "header.csv": "date,close"})
    stored = bytearray(zipped({"good.csv": "date\n1\n", "bad.csv": "date\nchanged\n", "late.csv": "date\n2\n"}, zipfile.ZIP_STORED))
    stored[stored.index(b"changed")] ^= 1
    packed = bytearray(zipped({"bad.csv": "date\n" + "2020-01-02\n" * 500, "ok.csv": "date\n3\n"}))
    packed[60:70] = b"\xff" * 10
    return [odd, bytes(stored), bytes(packed), odd[:-40], zipped({"a.txt": "date\n1\n"}), b"no zip", b"", None]


def test_stored_archives(spark):
    """Every line of every whole member, counted with plain string methods."""
    folder, expected = data_dir("sf0.01"), {}
    for row in datasets.read_table(spark, folder, "price_archives").collect():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row.content))
        except zipfile.BadZipFile:
            continue
        for name in archive.namelist():
            if name.lower().endswith(".csv"):
                try:
                    lines = archive.read(name).decode().replace("\r\n", "\n").split("\n")[1:]
                except Exception:
                    continue
                expected[row.archive_id, name] = sum(line != "" for line in lines)
    found = datasets.price_archive_zip_scan(spark, folder).groupBy("archive_id", "member").count().collect()
    assert {(row.archive_id, row.member): row["count"] for row in found} == {key: n for key, n in expected.items() if n}
    assert datasets.price_archive_problems(spark, folder).count() > 0
