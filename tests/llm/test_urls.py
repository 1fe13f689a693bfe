"""URL verdicts equal a direct search for the longest fitting rule."""

import random
import re
from collections import Counter

from wordimpact.llm import urls


def direct(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_equals_direct_search(spark):
    random.seed(4)
    hosts = ["com", "example.com", "www.example.com", "a.b.example.com", "myexample.com", "net", "x.net", "y.x.net", "É.net", ""]
    paths = ["", "/", "/en/", "/en/a", "/en/a/b", "/es/", "/e", "//", "/en/\U0010ffff"]
    rules = urls.PAGE_RULES + [("example.com", "/en/a", "allow"), ("example.com", "/en/a/b", "block"), ("x.net", "", "block")]
    rows = [f"{random.choice(['http', 'HTTPS', ''])}://{random.choice(hosts)}{random.choice(paths)}{random.choice(['', '?q=/en/', '#/en/://'])}" for _ in range(500)]
    rows += [None, "", "no-scheme.com/en/", "http://WWW.Example.COM/en/x", "http://example.com?x", "x\n://net/es/1", "http://" + "a." * 300 + "com/"]
    data = spark.createDataFrame([(i, u, "old") for i, u in enumerate(rows + rows[:50])], "page_id long, url string, verdict string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = Counter((r.url, r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(data, table).collect())
    assert got == Counter((u, *direct(u, rules)) for u in rows + rows[:50])
    assert urls.judge_urls(data, table.limit(0), default="block").where("rule is null and verdict = 'block'").count() == data.count()
    assert urls.judge_urls(data.limit(0), table).count() == 0
