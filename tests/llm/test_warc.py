import base64
import gzip
import hashlib
import os
import tempfile

from airlake.llm.warc import archived_pages, read_captures, write_archives

PAGES = "page_id long, url string, html string, digest string"

# Made-up pages; one payload imitates the start of another record.
HTML = [
    "<p>same</p>",
    "<p>same</p>",
    "<p>same</p>",
    None,
    "",
    "é🙂\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc",
    "long " * 400_000,
    "a",
    "a",
]


def _pages(spark):
    rows = [(n, f"https://host{n}.example/path{n}?q=1", html, "clash") for n, html in enumerate(HTML)]
    return spark.createDataFrame([*rows, (20, None, "no address", None), (21, "x\r\nWARC-Type: y", "odd address", None)], PAGES)


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def _expected(rows, least):
    out = {}
    for page, html in rows:
        size = len((html or "").encode())
        last = max(p for p, h in rows if (h or "") == (html or ""))
        revisit = size >= least and last != page
        out[page] = (size, _digest(html), "revisit" if revisit else "response", last if revisit else None)
    return out


def test_pages_come_back(spark):
    pages = _pages(spark)
    rows = [(r["page_id"], r["html"]) for r in pages.collect()]
    for least in (0, 5):
        got = archived_pages(pages, tempfile.mkdtemp() + "/archive", least).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == _expected(rows, least)


def test_captures_hold_all_their_records(spark):
    folder = tempfile.mkdtemp() + "/archive"
    write_archives(_pages(spark), folder, pages_per_file=3)
    captures = {r["metadata"][0].split()[-1]: r for r in read_captures(spark, folder).collect()}
    assert captures["5"]["payload"].decode() == HTML[5]
    assert captures["5"]["request"] == ["GET /path5?q=1 HTTP/1.1\r\nHost: host5.example\r\n\r\n"]
    assert all(len(r["metadata"]) == 1 for r in captures.values())
    assert captures["5"]["url"] == "https://host5.example/path5?q=1"
    assert captures["0"]["payload"] is None and captures["0"]["refers_to"] == captures["2"]["record_id"]
    assert captures["20"]["url"] is None and captures["21"]["url"] == "x%0D%0AWARC-Type: y"


def record(kind, name, block, more=""):
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{more}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


def test_records_are_joined_in_both_directions(spark):
    folder = tempfile.mkdtemp()
    to = "WARC-Concurrent-To: <{}>\r\n".format
    with open(os.path.join(folder, "a.warc"), "wb") as file:
        file.write(record("request", "q", "GET / HTTP/1.1\r\n\r\n") + record("response", "r", "HTTP/1.1 200 OK\r\n\r\nbody", to("q") + to("m1")))
        file.write(record("metadata", "m1", "a: 1\r\n") + record("metadata", "m2", "b: 2\r\n", to("r") + to("q")) + record("metadata", "m3", "c: 3\r\n", to("q")))
        file.write(record("response", "s", "HTTP/1.1 200 OK\r\n\r\nother"))
    rows = {r["record_id"]: (r["request"], r["metadata"]) for r in read_captures(spark, folder).collect()}
    assert rows == {"<r>": (["GET / HTTP/1.1\r\n\r\n"], ["a: 1\r\n", "b: 2\r\n", "c: 3\r\n"]), "<s>": (None, None)}


def test_archives_of_others_and_lone_records(spark):
    folder = tempfile.mkdtemp()
    page = record("response", "r", "HTTP/1.1 404 Not Found\r\nServer: x\r\n\r\nbody")
    info, request = record("warcinfo", "i", "software: x\r\n"), record("request", "q", "GET / HTTP/1.1\r\n\r\n", "WARC-Concurrent-To: <r>\r\n")
    with open(os.path.join(folder, "a.warc.gz"), "wb") as file:
        file.write(gzip.compress(info) + gzip.compress(page))
    with open(os.path.join(folder, "b.warc"), "wb") as file:
        file.write(request + record("request", "lone", "GET /x HTTP/1.1\r\n\r\n", "WARC-Concurrent-To: <gone>\r\n"))
    (row,) = read_captures(spark, folder).collect()
    assert (row["http_status"], bytes(row["payload"]), row["request"], row["metadata"]) == ("HTTP/1.1 404 Not Found", b"body", ["GET / HTTP/1.1\r\n\r\n"], None)


def test_missing_ids_repeated_rows_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "u", "x", None), (1, "u", "x", None), (None, "u", "x", None), (None, None, None, None)], PAGES)
    rows = archived_pages(pages, tempfile.mkdtemp() + "/archive").collect()
    assert sorted((str(r["page_id"]), r["record_type"]) for r in rows) == [("1", "response")] * 2 + [("None", "response")] * 2
    assert archived_pages(pages.limit(0), tempfile.mkdtemp() + "/archive").collect() == []


def test_damaged_archives_are_read_up_to_the_damage(spark):
    # Made-up records; the second one's length is no number.
    record = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{}>\r\nContent-Length: {}\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody{}\r\n\r\n"
    folder = tempfile.mkdtemp(prefix="airlake-test-")
    with open(os.path.join(folder, "a.warc"), "wb") as handle:
        handle.write("".join(record.format(n, size, n) for n, size in ((1, 24), (2, "many"), (3, 24))).encode())
    whole = gzip.compress("".join(record.format(n, 24, n) for n in range(4, 3000)).encode())
    with open(os.path.join(folder, "b.warc.gz"), "wb") as handle:
        handle.write(whole[: len(whole) // 2])
    rows = {r["record_id"]: r["payload"] for r in read_captures(spark, folder).collect()}
    assert (rows["<1>"], rows["<2>"], rows["<3>"], rows["<4>"]) == (b"body1", b"", b"body3", b"body4")
    assert 100 < len(rows) < 2999
