"""URL rules and decisions that aliases inherit, on made-up pages."""

from random import Random

from pyspark.sql import functions as F

from rewardseg.llm.urlfilter import judge_pages, linked_url, page_address


def test_rules_and_aliases(spark):
    canonical = '<link href="https://example.org/es/x" rel="canonical">'
    pages = [
        (1, "http://A.Example.ORG/es/1?x", None, ("a.example.org", "/es/1", "example.org/es/", "block")),
        (2, "https://shop.net/a", canonical, ("shop.net", "/a", None, "block")),
        (3, "http://www.shop.net/a/#top", "", ("www.shop.net", "/a/", None, "block")),
        (11, "https://shop.net/a?id=2", "", ("shop.net", "/a", None, "allow")),
        (12, "https://shop.net/b", '<link rel=canonical href="//example.org/es/gone">', ("shop.net", "/b", None, "block")),
        (4, "https://example.org/es/x", "", ("example.org", "/es/x", "example.org/es/", "block")),
        (5, None, canonical, ("", "", None, "allow")),
        (6, "no host/de/", "", ("", "", None, "allow")),
        (7, "https://other.net#top", '<META http-equiv="refresh" content="0; url=http://x.com/fr/1">', ("other.net", "", None, "allow")),
        (8, "http://x.com/fr/1", '<link rel=canonical href=http://y.com/de/2>', ("x.com", "/fr/1", "com/fr/", "allow")),
        (9, "http://y.com/de/2", "", ("y.com", "/de/2", "com/de/", "block")),
        (10, "http://notexample.org/es/1", "", ("notexample.org", "/es/1", "org/", "allow")),
        (10, "http://notexample.org/es/1", "", ("notexample.org", "/es/1", "org/", "allow")),
        (None, "http://example.org", "", ("example.org", "", None, "allow")),
    ]
    table = spark.createDataFrame([(*page[:3], 0) for page in pages], "page_id long, url string, html string, root int")
    rows = judge_pages(table).collect()
    assert sorted((row.page_id or 0, str(tuple(row[1:]))) for row in rows) == sorted((page[0] or 0, str(page[3])) for page in pages)
    assert judge_pages(table.limit(0)).count() == 0


def test_relative_links(spark):
    links = [
        ("https://a.net/x/y?q=/z/", "/new", "a.net/new"), ("https://a.net/x/y", "new", "a.net/x/new"), ("https://a.net", "new?u=http://b.net/", "a.net/new?u=http://b.net/"),
        ("https://a.net/x/y", "//b.net/new", "b.net/new"), ("https://a.net/x/y/z", "../new", "a.net/x/new"), ("https://a.net/x/y", "../../../new", "a.net/new"),
        ("https://a.net/x/y/z", "./..", "a.net/x"), ("https://a.net/x/y", "?page=2#end", "a.net/x/y?page=2"), ("https://a.net/x", "http://b.net/y", "b.net/y"),
        ("https://a.net/x", "mailto:me", None), ("no host", "/new", None), (None, "new", None), ("https://a.net/x", None, None),
    ]
    table = spark.createDataFrame(links, "url string, link string, want string")
    found = table.select("url", "link", page_address(linked_url(F.col("url"), F.col("link"))).alias("want"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, links))


def test_blocks_pass_along_relative_links(spark):
    pages = [
        (1, "https://shop.com/de/1", '<meta http-equiv="refresh" content="0; url=/new">', "block"), (2, "https://shop.com/new", "", "block"),
        (3, "https://shop.com/old/a", '<link rel="canonical" href="../de/3">', "block"), (4, "https://shop.com/de/3", None, "block"),
        (5, "https://other.net/a", '<link rel="canonical" href="//shop.com/de/3">', "block"), (6, "https://other.net/b", None, "allow"),
        (7, "https://other.net/c", '<base href="https://shop.com/de/"><link rel="canonical" href="3">', "block"),
    ]
    table = spark.createDataFrame([page[:3] for page in pages], "page_id long, url string, html string")
    assert sorted((row.page_id, row.verdict) for row in judge_pages(table).collect()) == [(page[0], page[3]) for page in pages]


def test_same_as_walking_all_links(spark):
    """Random links among few addresses, some of them not pages; most pages lead to one hub."""
    random = Random(5)
    sites = {"a.com/de": "block", "a.com/fr": "allow", "b.org/x": "allow", "c.net/x": None, "d.net/y": None}
    places = [f"{site}/{k}{query}" for site in sites for k in range(12) for query in ("", "?id=1")]
    pages = random.sample(places, 80)
    links = {page: random.choice(places) for page in pages if random.random() < 0.5}
    links |= {page: "c.net/x/0" for page in pages if page.startswith("d.net/y") and page not in links}
    near = {place: {place} for place in places}
    for one, other in links.items():
        if near[one] is not near[other]:
            near[one] |= near[other]
            for place in near[one]:
                near[place] = near[one]

    def verdict(page):
        own = sites[page.rsplit("/", 1)[0]]
        said = {sites[place.rsplit("/", 1)[0]] for place in near[page] if place in pages or place in links.values()}
        return own or ("block" if "block" in said and "allow" not in said else "allow")

    rows = [(k, f"http://{page}", f'<link rel="canonical" href="https://www.{links[page]}">' if page in links else None) for k, page in enumerate(pages)]
    found = judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted((row.page_id, row.verdict) for row in found.collect()) == [(k, verdict(page)) for k, page in enumerate(pages)]
