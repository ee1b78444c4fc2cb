"""Fetching and syncing files whose addresses fail, change or are not valid; all files are made up."""

from __future__ import annotations

import http.client

import pytest

from sectorlake.sources import fetch, portal
from sectorlake.sources.sync import LandingArea, sync_from_mirror

MIRROR = "mirror_id long, url string, http_status int, content binary"
PAGE = """<h2>Majandusaasta aruande andmed</h2><div><a href="http://[bad/x.zip">a</a><a href="b c.zip">b</a>
<a href="http://site/new.zip">c</a></div>"""


def mirror(spark, rows):
    return spark.createDataFrame([(i, *x) for i, x in enumerate(rows)], MIRROR)


def outcomes(report):
    return {r.file_name: (r.outcome, r.failed_urls, r.bytes) for r in report.collect()}


def test_links_that_are_no_address_stay_in_the_manifest(spark):
    pages = spark.createDataFrame([(1, "http://site/dir/", None, 200, PAGE)],
                                  "page_id long, page_url string, fetched_at timestamp, http_status int, html string")
    found = {r.url: r.file_name for r in portal.download_manifest(pages).collect()}
    assert found == {"http://[bad/x.zip": "x.zip", "http://site/dir/b c.zip": "b c.zip", "http://site/new.zip": "new.zip"}


@pytest.mark.parametrize("url", ["http://site/b c.zip", "http://[bad/x.zip", "nothing"])
def test_a_bad_address_gives_an_error(url):
    status, body, error = fetch.http_fetch(url)
    assert (status, body) == (None, None) and error


def test_a_body_that_is_cut_off_gives_an_error(monkeypatch):
    def broken(url, timeout):
        raise http.client.IncompleteRead(b"half")

    monkeypatch.setattr(fetch.urllib.request, "urlopen", broken)
    assert fetch.http_fetch("http://site/x")[2].startswith("IncompleteRead")


def test_an_address_is_asked_again_while_it_may_answer():
    answers = {"a": [(None, None, "down"), (503, None, "busy"), (200, b"x", None)], "b": [(404, None, "gone"), (200, b"x", None)],
               "c": [(500, None, "fault")] * 9}
    ask = fetch.patient(lambda url: answers[url].pop(0), 4, 0.001)
    assert [ask(x)[0] for x in "abc"] == [200, 404, 500]
    assert [len(answers[x]) for x in "abc"] == [0, 1, 5]


def test_each_host_is_asked_by_one_task(spark):
    manifest = spark.createDataFrame([(f"http://h{i % 2}/{i}", f"{i}") for i in range(6)], "url string, file_name string")
    found = fetch.fetch_files(manifest, lambda url: (200, url.encode(), None), pause=0.001).collect()
    assert sorted(bytes(r.content).decode() for r in found) == sorted(f"http://h{i % 2}/{i}" for i in range(6))


def test_only_new_and_changed_files_land(spark, tmp_path):
    names = ["same", "other", "new", "gone", "never", "two", "two"]
    urls = [f"http://site/{i}/{x}" for i, x in enumerate(names)]
    manifest = spark.createDataFrame([*zip(urls, names, strict=True), ("http://[bad", "never"), ("http://[bad", "same")],
                                     "url string, file_name string")
    first = mirror(spark, [(urls[0], 200, b"same"), (urls[1], 200, b"old"), (urls[3], 200, b"was here")])
    area = LandingArea(spark, str(tmp_path / "area"))
    assert outcomes(sync_from_mirror(area, manifest, first)) == {
        "same": ("new", 1, 4), "other": ("new", 0, 3), "gone": ("new", 0, 8), "new": ("failed", 1, None),
        "never": ("failed", 2, None), "two": ("failed", 2, None)}
    later = mirror(spark, [(urls[0], 200, b"same"), (urls[1], 200, b"new"), (urls[2], 200, b""), (urls[3], 404, None),
                           (urls[5], 503, b"x"), (urls[6], 200, b"22")])
    area = LandingArea(spark, str(tmp_path / "later"), area.files())
    assert outcomes(sync_from_mirror(area, manifest, later)) == {
        "same": ("unchanged", 1, 4), "other": ("changed", 0, 3), "gone": ("failed", 1, 8), "new": ("new", 0, 0),
        "never": ("failed", 2, None), "two": ("new", 1, 2)}
    assert area.files().count() == 3 + 3
    again = outcomes(sync_from_mirror(area, manifest, later))
    assert {x for x, *_ in again.values()} == {"unchanged", "failed"}
    assert area.files().count() == 6
