"""Url verdicts against rules applied one by one, and on hosts the classifier has not seen."""

from __future__ import annotations

import random
import re

from payframe.llm.quality import train_quality
from payframe.llm.url_filter import RULES, graded_urls, judge_urls


def _parts(url):
    """Host and path of a url, cut out character by character."""
    if url is None or "://" not in url:
        return "", ""
    rest = url[url.index("://") + 3 :]
    end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    return host, re.split("[?#]", rest[end:])[0]


def _rule(host, path):
    """The longest (rule, verdict) that fits."""
    fitting = []
    for verdict, rule in RULES:
        domain, start = rule.split("/", 1)
        labels, wanted = host.split("."), domain.split(".")
        if labels[-len(wanted) :] == wanted and path.startswith("/" + start):
            fitting.append((len(rule), rule, verdict))
    return max(fitting)[1:] if fitting else (None, None)


def test_hosts_paths_and_rules_equal_brute_force(spark):
    draw = random.Random(9)
    parts = ["http", "://", "://", "www.", "Example.com", "example.com", ".net", "com", "/en/", "/es/", "/fr/", "/", "?", "#", "x", "É", "\n", "@", ":"]
    urls = ["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(3000)] + [None, "", "://", "a://com/", "A://WWW.EXAMPLE.COM/en/"]
    # A repeated row, and a column with the name of a result's.
    rows = [(i, url, "x") for i, url in enumerate(urls)] + [(0, urls[0], "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string")
    labelled = spark.createDataFrame([("http://a.org/", "allow")], "url string, verdict string")
    found = judge_urls(pages, labelled).collect()
    assert len(found) == len(rows)
    for r in found:
        host, path = _parts(urls[r.page_id])
        rule, verdict = _rule(host, path)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow"), urls[r.page_id]
    assert judge_urls(pages.limit(0), labelled.limit(0)).count() == 0


def test_verdicts_on_hosts_not_seen_before(spark):
    """Names are made up; those to block hold one of three words."""
    draw = random.Random(1)

    def host(bad):
        name = "".join(draw.choices("abcdefghilmnorstu", k=6))
        return name[:3] + draw.choice(["casino", "pills", "poker"]) + name[3:] if bad else name + draw.choice(["garden", "museum", "school"])

    rows = [(i, f"http://{host(i % 2)}.org/{i}", "block" if i % 2 else "allow") for i in range(1200)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, verdict string")
    found = judge_urls(table.where("page_id >= 800"), table.where("page_id < 800")).collect()
    assert sum((r.verdict == "block") == r.page_id % 2 for r in found) >= 0.95 * len(found)


def test_urls_are_labelled_by_their_pages_text(spark):
    texts = {0: "bad awful words", 2: "fine useful words"}
    docs = spark.createDataFrame([(2 * i + g // 2, g, f"{texts[g]} {i}") for i in range(200) for g in texts], "doc_id bigint, grade int, text string")
    model = train_quality(docs, docs.select("doc_id", "grade"))
    html = "<nav>awful</nav><script>bad()</script><!-- bad --><p class='bad'>{}</p>"
    rows = [(f"http://{g}.org/{i}", html.format(texts[g])) for i in range(20) for g in texts] + [(None, None), ("http://none.org/", None)]
    pages = spark.createDataFrame(rows, "url string, html string")
    found = {r.url: r.verdict for r in graded_urls(pages, model).collect()}
    assert len(found) == 41 and None not in found
    assert all(found[url] == ("allow" if "//2" in url else "block") for url, page in rows if page)
    assert graded_urls(pages, model, most=7).count() == 7
