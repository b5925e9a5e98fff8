"""Archives: exact round trips, revisits, segments, and damage."""

from __future__ import annotations

import glob
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from tierline.llm.warc import archived_pages, read_records, write_archives


def expected(rows):
    originals = {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        if len(payload) >= 100:
            originals[payload] = min(page_id, originals.get(payload, page_id))
    out = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first = originals.get(payload, page_id)
        out.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(),
                    "response" if first == page_id else "revisit", None if first == page_id else first))
    return sorted(out, key=str)


def test_all_pages(spark, sf001):
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    assert sorted(map(tuple, archived_pages(spark, sf001).collect()), key=str) == expected(rows)


# Pages made up for the test; some payloads look like parts of an archive.
ODD_PAGES = [(1, None, None), (2, "http://a b\r\nX: y", ""), (3, "u", "é𝒳" * 5000), (4, "u", "é𝒳" * 5000), (0, "u", "é𝒳" * 5000),
             (5, "u", "x" * 99), (6, "u", "x" * 99), (7, "u", "x" * 100), (8, "u", "x" * 100),
             (9, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40), (9, "u", "z" * 4096), (10, "u", "\r\n")]


@pytest.mark.parametrize("segment,archive", [(1000, 3000), (4096, 1 << 20), (1 << 20, 500)])
def test_segments_and_odd_pages(spark, tmp_path, segment, archive):
    path = str(tmp_path / "archives")
    pages = spark.createDataFrame(ODD_PAGES, "page_id long, url string, html string")
    write_archives(pages, path, segment, archive)
    assert sorted(map(tuple, read_records(spark, path).collect()), key=str) == expected(ODD_PAGES)


def test_damage_is_found(spark, tmp_path):
    path = str(tmp_path / "archives")
    pages = spark.createDataFrame([(1, "u", "abc" * 1000)], "page_id long, url string, html string")
    write_archives(pages, path, 1000)
    [name] = glob.glob(f"{path}/*.gz")
    damaged = tmp_path / "damaged"
    damaged.mkdir()
    (damaged / "a.gz").write_bytes(gzip.compress(gzip.open(name).read().replace(b"bcabc", b"bcXbc", 1)))
    with pytest.raises(PythonException, match="differs"):
        read_records(spark, str(damaged)).collect()


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_records(spark, path).count() == 0
