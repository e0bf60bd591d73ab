import datetime as dt
import random

from pyspark.sql import functions as F

from airlake.llm.url_lists import filter_urls, url_keys

CAPTURES = "url string, fetched_at timestamp_ntz, pattern string"
ENTRIES = "pattern string, action string, reason string, changed_at timestamp_ntz"


def _day(n, hour=0):
    return dt.datetime(2023, 1, 1, hour) + dt.timedelta(days=n)


def test_patterns_of_an_address(spark):
    urls = {
        "https://User@A.b.org:80/x//y/?q#z": ["org", "b.org", "a.b.org", "a.b.org/x", "a.b.org/x/y"],
        "http://b.org": ["org", "b.org"],
        "http://b.org./": ["org", "b.org"],
        "http://B.org./X": ["org", "b.org", "b.org/X"],
        "no address": [],
        "": [],
    }
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_keys(F.col("url")))
    assert dict(map(tuple, rows.collect())) == urls


def _judge(url, at, entries, patterns):
    found = None
    if url is None or at is None:
        return False, None, None, None
    for pattern in patterns[url]:
        changes = [(e[3], e[1], e[2]) for e in entries if e[0] == pattern and e[3] is not None and e[3] <= at]
        if changes and max(changes)[1] in ("block", "allow"):
            found = (max(changes)[1] == "block", pattern, max(changes)[2], max(changes)[0])
    return found or (False, None, None, None)


def test_equals_reading_the_list_at_each_fetch(spark):
    pick = random.Random(8)
    hosts = ["b.org", "a.b.org", "c.com", "x.c.com"]
    urls = [f"http://{h}/{p}" for h in hosts for p in ("", "x", "x/y", "z")]
    entries = [(pick.choice([*hosts, "org", "a.b.org/x", "c.com/x/y"]), pick.choice(["block", "allow", "remove"]), f"r{n}", _day(pick.randrange(400))) for n in range(60)]
    entries += [(None, "block", "no pattern", _day(1)), ("b.org", "block", "no date", None), entries[0]]
    captures = [(pick.choice(urls), _day(pick.randrange(420), pick.choice([0, 5])), "clash") for _ in range(600)]
    captures += [captures[0], captures[0], (None, _day(3), None), ("http://b.org/", None, None)]
    table = spark.createDataFrame(captures, CAPTURES)
    got = filter_urls(table, spark.createDataFrame(entries, ENTRIES)).collect()
    patterns = dict(map(tuple, table.where("url is not null").select("url", url_keys(F.col("url"))).distinct().collect()))
    assert len(got) == len(captures)
    assert sum(r["blocked"] for r in got) > 50
    for r in got:
        assert (r["blocked"], r["pattern"], r["reason"], r["valid_from"]) == _judge(r["url"], r["fetched_at"], entries, patterns)


def test_listed_hosts_match_in_any_letter_case(spark):
    entries = spark.createDataFrame([("B.Org./X", "block", "r", _day(0)), ("b.org/y", "block", "r", _day(0))], ENTRIES)
    urls = ["http://b.ORG/X/1", "http://b.org./X", "http://b.org/x", "http://b.org/Y", "http://b.org./y"]
    got = filter_urls(spark.createDataFrame([(u, _day(1), "x") for u in urls], CAPTURES), entries)
    assert {r["url"]: r["blocked"] for r in got.collect()} == dict(zip(urls, [True, True, False, False, True]))


def test_empty_tables(spark):
    captures = spark.createDataFrame([("http://b.org", _day(1), "x")], CAPTURES).drop("pattern")
    entries = spark.createDataFrame([("b.org", "block", "r", _day(0))], ENTRIES)
    assert [r["blocked"] for r in filter_urls(captures, entries.limit(0)).collect()] == [False]
    assert filter_urls(captures.limit(0), entries).collect() == []
