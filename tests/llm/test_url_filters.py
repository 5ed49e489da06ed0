"""URL list history against a plain replay of its events. All URLs and entries are made up for the tests."""

from ledgerlens.llm.url_filters import judge_captures

EVENTS = [
    ("domain", "bad.example", "add", 10), ("domain", "bad.example", "remove", 20), ("domain", "bad.example", "add", 30), ("domain", "bad.example", "add", 35),
    ("host", "www.one.example", "add", 5), ("prefix", "two.example/a/b/", "add", 0), ("domain", "Tie.example", "add", 7), ("domain", "tie.example", "remove", 7),
    (None, "x", "add", 1), ("domain", None, "add", 1), ("domain", "y", None, 1), ("domain", "z", "add", None),
]
URLS = [
    "http://bad.example/x", "https://WWW.sub.Bad.example:8080?q", "http://notbad.example/", "http://www.one.example", "http://deep.www.one.example", "http://two.example/a/b", "http://two.example/a/bc",
    "http://two.example/a/b/c?d=/e", "http://tie.example", "http://user@bad.example./", None, "", "no url", "http://", "http:///path",
]


def covers(scope, pattern, url):
    if not url or "://" not in url:
        return False
    rest = url.split("://")[1].split("?")[0].split("@")[-1].lower()
    host = rest.split("/")[0].split(":")[0].rstrip(".")
    path = "/".join([host, *[s for s in rest.split("/")[1:] if s]]) + "/"
    return {"domain": ("." + host).endswith("." + pattern), "host": host == pattern, "prefix": path.startswith(pattern.rstrip("/") + "/")}[scope]


def test_every_capture_meets_the_entries_of_its_time(spark):
    times = [None, 0, 7, 10, 19, 20, 30, 36]
    rows = [(i * 10 + j, url, t, "x") for i, url in enumerate(URLS) for j, t in enumerate(times)]
    captures = spark.createDataFrame(rows, "capture_id long, url string, fetched_at long, pattern string")
    events = spark.createDataFrame(EVENTS, "scope string, pattern string, action string, at long")
    got = {r["capture_id"]: r["blocked"] for r in judge_captures(captures, events).collect()}
    for capture, url, at, _ in rows:
        state = {}
        for scope, pattern, action, when in sorted((e for e in EVENTS if None not in e), key=lambda e: (e[3], e[2])):
            if at is not None and when <= at:
                state[scope, pattern.lower()] = action
        assert got[capture] == any(a == "add" and covers(*key, url) for key, a in state.items()), (url, at)
    assert len(got) == len(rows)
    assert judge_captures(captures, events.limit(0)).where("blocked").count() == 0 and judge_captures(captures.limit(0), events).count() == 0
