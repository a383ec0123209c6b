import datetime
import random

from starledger.llm.url_lists import apply_url_lists


def day(n: int) -> datetime.date:
    return datetime.date(2024, 1, 1) + datetime.timedelta(n)


def test_equals_replaying_the_lists(spark):
    rng = random.Random(14)
    domains = ["a.com", "x.a.com", "y.x.a.com", "b.org", "com", "c.net"]
    entries = {(d, day(rng.randrange(60))): rng.choice(["spam", "adult", None, None]) for d in domains * 4}
    pages = [(i, f"HTTPS://u:p@{rng.choice(['', 'www.'])}{rng.choice(domains)}:80/q?x=http://b.org/", day(rng.randrange(-3, 70))) for i in range(500)]

    def active(url: str, when: datetime.date):
        host = url.split("@")[1].split(":")[0]
        for domain in (host.split(".", n)[-1] for n in range(host.count(".") + 1)):
            past = [(on, category) for (d, on), category in entries.items() if d == domain and on <= when]
            if past and max(past)[1]:
                return domain, max(past)[1], max(past)[0]
        return None, None, None

    captures = spark.createDataFrame([(*p, "old") for p in pages], "page_id long, url string, fetched_on date, category string")
    lists = spark.createDataFrame([(d, on, c) for (d, on), c in entries.items()], "domain string, day date, category string")
    got = {r["page_id"]: (r["listed_domain"], r["category"], r["listed_on"]) for r in apply_url_lists(captures, lists).collect()}
    assert got == {i: active(url, when) for i, url, when in pages}


def test_odd_rows(spark):
    captures = spark.createDataFrame([(1, None, day(0)), (2, "not a url", day(0)), (3, "http://a.com", None), (4, "http://A.com./", day(5)), (4, "http://A.com./", day(5))], "page_id long, url string, fetched_on date")
    lists = spark.createDataFrame([("a.com", day(1), "spam"), ("a.com", day(1), None), (None, day(1), "spam"), ("a.com", None, None)], "domain string, day date, category string")
    got = sorted((r["page_id"], r["category"] or "") for r in apply_url_lists(captures, lists).collect())
    assert got == [(1, ""), (2, ""), (3, ""), (4, "spam"), (4, "spam")]
    assert apply_url_lists(captures.limit(0), lists.limit(0)).count() == 0
    assert apply_url_lists(captures, lists.limit(0)).where("category is not null").count() == 0
