"""The address filter on addresses made up for the test."""

import re

from pyspark.sql import functions as F

from dockyard.llm.url_filter import Rule, has_unwanted_word, judge, train

RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"))
NAMES = ["river", "garden", "history", "kitchen", "physics", "village", "mountain", "library"]


def addresses(spark, n, seed):
    """Plain hosts, and one in five with an unwanted word; every host is new."""
    pick = lambda salt, size: F.pmod(F.xxhash64("id", F.lit(seed + salt)), F.lit(size)).cast("int")
    name = F.array(*map(F.lit, NAMES))[pick(1, len(NAMES))]
    bad = F.array(F.lit("casino-"), F.lit("spam-"), F.lit("cheap-pills-"))[pick(2, 3)]
    host = F.concat(F.when(pick(3, 5) == 0, bad).otherwise(""), name, F.hex(pick(4, 1 << 20)), F.lit(".net"))
    return spark.range(n).select(F.col("id").alias("page_id"), F.concat(F.lit("https://"), host, F.lit("/a/"), "id").alias("url"))


def test_hosts_that_were_never_seen(spark):
    labelled = lambda df: df.withColumn("blocked", has_unwanted_word(F.col("url")))
    judged = labelled(judge(addresses(spark, 500, 90), train(labelled(addresses(spark, 2000, 10))), ()))
    right = judged.where((F.col("verdict") == "block") == F.col("blocked")).count()
    assert right >= 0.95 * 500 and judged.where("blocked").count() > 50


def test_longest_fitting_rule_decides(spark):
    urls = [None, "", "no address", "http://", "HTTP://A.ORG/x", "http://org", "http://org/", "http://horg/", "x://example.org/es/?a",
            "x://WWW.Example.Org/en/12#/es/", "x://example.org?/es/", "x://a.example.org/ES/1", "http://é.org/\nq", "http://a://b/es/",
            "http://" + "long" * 50_000 + ".org/" + "x" * 50_000]

    def expected(url):
        rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest, re.S).groups()
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.host + r.path), default=None)
        return host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, urls[4]])], "page_id long, url string, host string")
    for labelled in (pages.limit(0), pages):  # without a blocked one, nothing speaks against an address
        got = judge(pages, train(labelled.select("url", F.lit(False).alias("blocked"))), RULES).orderBy("page_id").collect()
        assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [expected(u) for u in [*urls, urls[4]]]


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, blocked boolean")
    assert judge(none, train(none)).count() == 0
