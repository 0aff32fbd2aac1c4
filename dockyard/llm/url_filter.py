"""Allows or blocks pages by their address.

Rules for hosts and paths come first; the longest that fits decides. Boosted
trees judge all other addresses by their form: lengths, depth, digits,
hyphens, entropy, parameters, and how many labelled addresses under the same
host suffixes are blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.common import stored, table


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and paths that start with ``path``."""
    verdict: str
    host: str
    path: str = "/"


RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))
#: Words of host names that mark an address as unwanted.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "viagra")
#: Labelled addresses that a model learns from, at most.
TRAINING_URLS = 50_000
#: Host suffixes of so many labels have statistics of their own.
SUFFIX_LABELS = (1, 2, 3)
#: Labelled addresses that count as much as what is usual.
PRIOR = 2.0
TREES, DEPTH, SEED = 20, 4, 7


class UrlModel(NamedTuple):
    """``usual``: share of blocked addresses; ``suffixes``: (suffix, rate), at most
    three for each training address; ``trees``: none where all labels agree."""
    usual: float
    suffixes: DataFrame
    trees: GBTClassificationModel | None


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; empty for null and without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(length, verdict, rule) of the longest rule that fits, else null."""
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.verdict).alias("verdict"),
                               F.lit(r.host + r.path).alias("rule"))) for r in rules]
    none = F.lit(None).cast("struct<length: int, verdict: string, rule: string>")
    return F.array_max(F.array(none, *fitting))


def has_unwanted_word(url: Column, words: Sequence[str] = UNWANTED_WORDS) -> Column:
    """Whether a part of the host name, between dots and hyphens, is one of ``words``."""
    return F.arrays_overlap(F.split(host_and_path(url)[0], "[.-]"), F.array(*map(F.lit, words)))


def _suffix(host: Column, labels: int) -> Column:
    return F.concat(F.lit(f"{labels} "), F.substring_index(host, ".", -labels))


def _featured(urls: DataFrame, usual: float, suffixes: DataFrame) -> DataFrame:
    """``urls`` (with columns url and host) and their ``features``."""
    url, host = F.coalesce("url", F.lit("")), F.col("host")
    length = F.length(url)
    count = lambda text, chars: F.length(text) - F.length(F.translate(text, chars, ""))
    share = lambda c: F.length(F.replace(host, c, F.lit(""))) / -F.length(host) + 1
    entropy = F.aggregate(F.array_distinct(F.split(host, "")), F.lit(0.0),
                          lambda total, c: total - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))
    measures = {"length": length, "host_length": F.length(host), "depth": count(url, "/"), "dots": count(host, "."),
                "hyphens": count(host, "-"), "digits": count(url, digits) / F.greatest(length, F.lit(1)),
                "parameters": count(url, "?&"), "entropy": entropy}
    rows = urls.withColumns({f"_{name}": c.cast("double") for name, c in measures.items()})
    for n in SUFFIX_LABELS:  # bounded by TRAINING_URLS
        rates = F.broadcast(suffixes.select(F.col("suffix").alias("_suffix"), F.col("rate").alias(f"_rate{n}")))
        rows = (rows.withColumn("_suffix", _suffix(host, n)).join(rates, "_suffix", "left").drop("_suffix")
                .fillna(usual, [f"_rate{n}"]))
    names = [f"_{name}" for name in measures] + [f"_rate{n}" for n in SUFFIX_LABELS]
    return VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep").transform(rows).drop(*names)


def train(labelled: DataFrame, max_urls: int = TRAINING_URLS) -> UrlModel:
    """Learns from addresses labelled as ``blocked`` or not (url, blocked).

    Of more than ``max_urls`` a fixed random choice is used. Half of them give
    the suffix statistics and the other half the trees, which so see the
    statistics as new addresses will. Rows with a null are left out.
    """
    urls = labelled.select("url", F.col("blocked").cast("double").alias("label")).dropna()
    number = F.xxhash64("url")
    urls = stored(urls.orderBy(number, "url").limit(max_urls).select(
        "*", host_and_path(F.col("url"))[0].alias("host"), (F.pmod(number, F.lit(2)) == 0).alias("counted")), "labelled-urls")
    usual = urls.agg(F.avg("label")).first()[0] or 0.0
    suffix = F.explode(F.array(*[_suffix(F.col("host"), n) for n in SUFFIX_LABELS]))
    rate = (F.sum("label") + PRIOR * usual) / (F.count("*") + PRIOR)
    suffixes = stored(urls.where("counted").select(suffix.alias("suffix"), "label").groupBy("suffix")
                      .agg(rate.alias("rate")), "url-suffixes")
    rest = urls.where("not counted")
    if rest.select("label").distinct().count() < 2:
        return UrlModel(usual, suffixes, None)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=SEED)
    return UrlModel(usual, suffixes, trees.fit(_featured(rest, usual, suffixes)))


def judge(pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = RULES) -> DataFrame:
    """page_id, url, host, path, rule, score, verdict of every page.

    ``score`` is the model's probability that the address is unwanted; it
    decides where no rule fits. Null addresses and such without a host are
    judged like others. Further columns of ``pages`` are left out.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    if model.trees is None:
        rows = rows.withColumn("score", F.lit(model.usual))
    else:
        model.trees.setPredictionCol("").setRawPredictionCol("")
        scored = model.trees.transform(_featured(rows, model.usual, model.suffixes))
        rows = scored.withColumn("score", vector_to_array("probability")[1])
    found = fitting_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return rows.withColumn("found", found).select(
        "page_id", "url", "host", "path", "found.rule", "score", F.coalesce("found.verdict", own).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page allowed or blocked; the model learns from pages labelled by the words of their hosts."""
    pages = table(spark, tables_dir, "pages")
    return judge(pages, train(pages.select("url", has_unwanted_word(F.col("url")).alias("blocked"))))
