"""Archive conversion and dated block lists. Pages and lists are made up for the tests."""

import datetime as dt
import gzip

import duckdb
import pytest

from meteoflux.llm.legacy_archives import ARC_FIELDS, convert_archives, read_warc
from meteoflux.llm.url_lists import DOMAIN_LISTS_AT_FETCH_TIME_SQL, check_captures

CHANGES = "list_name string, pattern string, action string, changed_at timestamp"


def arc(version, records):
    block = f"{version} 0 test\n{' '.join(ARC_FIELDS[version])}\n".encode()
    out = f"filedesc://a.arc 0.0.0.0 20000101000000 text/plain {len(block)}\n".encode() + block
    middle = b"" if version == "1" else b" 200 - - 0 a.arc"
    for url, date, kind, content in records:
        out += b"\n%s 192.0.2.1 %s %s%s %d\n" % (url, date, kind, middle, len(content)) + content
    return out


def test_archives_round_trip(frame, spark, scratch):
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    raw = bytes(range(256)) * 300
    first = arc("1", [(b"http://a/", b"20000102000000", b"text/html", http + b"same"),
                      (b"http://b/ with space", b"20000101000000", b"text/html", http + b"same"),
                      (b"http://c/", b"20000103000000", b"image/gif", raw)])
    second = arc("2", [(b"http://d/", b"20000104000000", b"text/html", http),
                       (b"http://e/", b"20000105000000", b"text/html", http + b"WARC/1.1\r\n\r\n")])
    archives = frame([("x/1.arc", bytearray(first)), ("x/2.arc.gz", bytearray(gzip.compress(second))),
                      ("x/empty.arc", bytearray())], "path string, content binary")
    convert_archives(archives, f"{scratch}/warc")
    got = {r["url"]: r for r in read_warc(spark, f"{scratch}/warc").collect()}
    assert len(got) == 5
    kept = got["http://b/ with space"]  # the earlier of two equal payloads
    assert (kept["record_type"], bytes(kept["payload"])) == ("response", b"same")
    again = got["http://a/"]
    assert (again["record_type"], again["refers_to"]) == ("revisit", kept["record_id"])
    assert again["payload_digest"] == kept["payload_digest"] and again["payload"] is None
    assert got["http://c/"]["record_type"] == "resource"
    assert bytes(got["http://c/"]["payload"]) == raw
    assert bytes(got["http://d/"]["payload"]) == b"" and bytes(got["http://d/"]["http_header"]) == http
    assert bytes(got["http://e/"]["payload"]) == b"WARC/1.1\r\n\r\n"
    assert got["http://e/"]["date"] == "2000-01-05T00:00:00Z"


def test_a_broken_archive_is_named(frame, scratch):
    broken = arc("1", [(b"http://a/", b"20000102000000", b"text/html", b"longer")])[:-3]
    with pytest.raises(Exception, match="broken.arc"):
        convert_archives(frame([("broken.arc", bytearray(broken))], "path string, content binary"),
                         f"{scratch}/warc")


def test_lists_hold_as_of_the_fetch_time(frame):
    def day(n):
        return dt.datetime(2023, 1, 1) + dt.timedelta(days=n)

    hosts = ["a.example.com", "b.example.com", "example.com", "badexample.com", "EXAMPLE.com.", "x"]
    captures = [(i, f"http://{h}/p?q=1", day(d), "c") for i, (h, d) in enumerate(
        (h, d) for h in hosts for d in range(0, 60, 7))] + [(900, None, day(1), None),
                                                           (901, "no url", day(1), None)] * 2
    changes = [("spam", "example.com", "add", day(5)), ("spam", "example.com", "remove", day(20)),
               ("spam", "example.com", "add", day(40)), ("spam", "a.example.com", "add", day(0)),
               ("bad", "x", "add", day(14)), ("bad", "x", "remove", day(14)), (None, None, None, None)]
    df = frame(captures, "id long, url string, fetched_at timestamp, lists string")
    got = check_captures(df, frame(changes, CHANGES)).collect()
    assert len(got) == len(captures)
    con = duckdb.connect()
    con.execute("CREATE TABLE captures(id BIGINT, url VARCHAR, fetched_at TIMESTAMP, c VARCHAR)")
    con.execute("CREATE TABLE changes(list_name VARCHAR, pattern VARCHAR, action VARCHAR, "
                "changed_at TIMESTAMP)")
    con.executemany("INSERT INTO captures VALUES (?, ?, ?, ?)",
                    [(i, u and u.replace("com.", "com"), t, c) for i, u, t, c in captures])
    con.executemany("INSERT INTO changes VALUES (?, ?, ?, ?)", changes)
    want = {(u, t): (n, lists) for u, t, n, lists in con.sql(DOMAIN_LISTS_AT_FETCH_TIME_SQL).fetchall()}
    for r in got:
        key = (r["url"] and r["url"].replace("com.", "com"), r["fetched_at"])
        found = want.get(key, (0, ""))
        assert (r["active_entries"], ",".join(r["lists"])) == found, key
        assert r["blocked"] == (found[0] > 0)
    assert check_captures(df, frame([], CHANGES)).where("blocked").count() == 0
