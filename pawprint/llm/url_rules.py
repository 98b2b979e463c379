"""Judge URLs by a rule list and, beyond it, by association rules mined from labelled URLs."""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.storage import stored
from pawprint.tables import read_table

#: (host, path, verdict) of the list that page URLs are judged by.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
BLOCKED = "label=block"


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one or for null."""
    return F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")


def url_host(url: Column) -> Column:
    """The host between ``://`` and the next slash, question mark or hash, A-Z in lower case."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path behind the host, up to a question mark or hash."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: host labels, path segments with a letter, and query keys."""
    query = F.regexp_extract(_rest(url), r"^[^?#]*\?([^#]*)", 1)
    found = F.concat(
        F.transform(F.split(url_host(url), r"\."), lambda x: F.concat(F.lit("host="), x)),
        F.transform(F.filter(F.split(url_path(url), "/"), lambda x: x.rlike("[^0-9]")), lambda x: F.concat(
            F.lit("path="), F.regexp_replace(x, "[0-9]+", "0"))),
        F.transform(F.filter(F.split(query, "&"), lambda x: x != ""), lambda x: F.concat(
            F.lit("query="), F.substring_index(x, "=", 1))))
    return F.array_distinct(found)


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.8,
               min_urls: int = 20) -> DataFrame:
    """Token combinations that foretell a blocked URL, from ``labelled`` (url, blocked).

    FP-growth mines the combinations; rules below the support or confidence are pruned, and so
    are those that hold another rule's tokens. A rule also needs ``min_urls`` blocked URLs, as in a
    small table the support alone is reached by chance. Returns (key, tokens, confidence), where ``key``
    is the rule's rarest token, by which the rules are indexed. Null labels are left out.
    """
    items = url_tokens(F.col("url"))
    baskets = stored(labelled.where("blocked is not null").select(
        F.when(F.col("blocked"), F.array_append(items, F.lit(BLOCKED))).otherwise(items).alias("items")), "url-items")
    schema = "key string, tokens array<string>, confidence double"
    n = baskets.count()
    if n < min_urls or not n:
        return labelled.sparkSession.createDataFrame([], schema)
    # half a URL less, as the share is multiplied by n again and rounded up
    model = FPGrowth(itemsCol="items", minSupport=max(min_support, (min_urls - 0.5) / n), minConfidence=min_confidence).fit(baskets)
    rules = stored(model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
                   .select(F.array_sort("antecedent").alias("tokens"), "confidence"), "url-rules")
    single = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("key"), "freq")
    keyed = (rules.select("tokens", "confidence", F.explode("tokens").alias("key")).join(single, "key")
             .groupBy("tokens", "confidence").agg(F.min_by("key", F.struct("freq", "key")).alias("key")))
    shorter = rules.select(F.col("tokens").alias("part"), F.col("tokens")[0].alias("t"))
    longer = rules.select("tokens", F.explode("tokens").alias("t")).join(shorter, "t").where(
        (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0))
    return keyed.join(longer.select("tokens").distinct(), "tokens", "left_anti").select("key", "tokens", "confidence")


def judge_urls(pages: DataFrame, rules: DataFrame, mined: DataFrame, url_col: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to ``pages``, in place of columns of the same names.

    A rule (host, path, verdict) of the list fits its host and all subdomains if the URL's path
    starts with the rule's; the longest wins, and of equal ones the greatest. A URL that no
    listed rule fits is blocked if it has all tokens of a mined rule, and allowed otherwise; so
    are null URLs and those without ``://``.
    """
    url = F.col(url_col)
    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(F.struct(*others).alias("page"), url_host(url).alias("host"), url_path(url).alias("path"),
                         url_tokens(url).alias("url_tokens"))
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    listed = rules.select(F.col("host").alias("domain"), F.struct(
        F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "path", "verdict").alias("r"))
    by_host = (pages.select("host").distinct().withColumn("domain", F.explode(suffixes)).join(listed, "domain")
               .groupBy("host").agg(F.collect_list("r").alias("listed")))
    # URLs with the same tokens share one lookup
    hits = (pages.select("url_tokens").distinct().withColumn("key", F.explode("url_tokens")).join(mined, "key")
            .where(F.size(F.array_except("tokens", "url_tokens")) == 0).select("url_tokens").distinct()
            .withColumn("mined", F.lit("block")))
    best = F.array_max(F.filter("listed", lambda r: F.startswith(F.col("path"), r["path"])))
    return (pages.join(by_host, "host", "left").join(hits, "url_tokens", "left").withColumn("best", best)
            .select("page.*", "host", "path", "best.rule", F.coalesce("best.verdict", "mined", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all page URLs: (page_id, host, path, rule, verdict).

    Rules are mined from the pages whose document is labelled; poor or toxic ones count as blocked.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules, mine_rules(pages.join(labels, "page_id"))).select(
        "page_id", "host", "path", "rule", "verdict")
