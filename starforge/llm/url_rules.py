"""URL filter: curated rules first, then rules mined from labelled URLs.

FP-growth finds combinations of URL tokens that labelled pages to block have
in common. Combinations with enough support and confidence become rules,
looked up by an inverted index from token to rule. Tokens that occur in exactly
the same URLs are mined as one, since their combinations would double with each.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.config import bounded_broadcast
from starforge.llm.components import store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BLOCK = "label=block"

# Least number of labelled URLs that a combination needs, and least share of
# its URLs that are to be blocked.
LEAST_URLS = 10
LEAST_CONFIDENCE = 0.7

# Labelled URLs read at most for mining, chosen by a hash.
SAMPLE_ROWS = 200_000


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is written like ``example.com/de/``: it fits that host and its
    subdomains where the path starts with the rule's path.
    """
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        of_host = (host == domain) | host.endswith(f".{domain}")
        fitting.append(F.when(of_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("string")


def url_tokens(url: Column) -> Column:
    """Distinct parts of a URL: host labels, path segments and query keys, digits written as #."""
    plain = lambda x: F.regexp_replace(x, "[0-9]+", "#")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    parts = F.concat(
        F.transform(F.split(host_of(url), r"\."), lambda x: F.concat(F.lit("host="), plain(x))),
        F.transform(F.split(path_of(url), "/"), lambda x: F.concat(F.lit("path="), plain(x))),
        F.transform(F.split(query, "&"), lambda x: F.concat(F.lit("query="), plain(F.substring_index(x, "=", 1)))))
    return F.filter(F.array_distinct(F.coalesce(parts, F.array().cast("array<string>"))), lambda x: ~x.endswith("="))


def merged_tokens(urls: DataFrame, least: int) -> DataFrame:
    """``token`` and ``item`` for tokens of at least ``least`` rows; tokens of exactly the same rows share an item.

    Takes ``row`` and ``token``, each pair once. Rows are compared by their
    number and two sums of their hashes.
    """
    sums = [F.sum(F.xxhash64("row", F.lit(k)).cast("decimal(20,0)")).alias(f"sum{k}") for k in (1, 2)]
    rows = urls.groupBy("token").agg(F.count("*").alias("n"), *sums).where(F.col("n") >= least)
    items = rows.groupBy("n", "sum1", "sum2").agg(F.min("token").alias("item"))
    return rows.join(items, ["n", "sum1", "sum2"]).select("token", "item")


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Token combinations that mark URLs to block: ``rule``, ``parts``, ``confidence``, ``support``.

    A URL matches if it holds a token of each of the ``parts``, arrays of tokens
    that occurred together only. Takes ``url`` and ``blocked`` (boolean), rows
    with a null left out; repeated rows count as often as they occur, and an
    empty table gives no rules. A rule is dropped if a part of it is a rule
    already with at least its confidence.
    """
    spark = labelled.sparkSession
    known = store(labelled.where("url is not null and blocked is not null").select("url", "blocked")
                  .orderBy(F.xxhash64("url"), "url", "blocked").limit(SAMPLE_ROWS)
                  .select(F.monotonically_increasing_id().alias("row"), "blocked", url_tokens(F.col("url")).alias("tokens")), spark, "labelled-urls")
    total = known.count()
    if not total:
        return spark.createDataFrame([], "rule long, parts array<array<string>>, confidence double, support double")
    tokens = known.select("row", "blocked", F.explode("tokens").alias("token"))
    merged = store(merged_tokens(tokens, LEAST_URLS), spark, "merged-tokens")
    held = tokens.join(bounded_broadcast(merged), "token").groupBy("row", "blocked").agg(F.collect_set("item").alias("items"))
    labels = F.when(F.col("blocked"), F.array(F.lit(BLOCK))).otherwise(F.array().cast("array<string>"))
    # URLs without a frequent token support no rule, so the least support is a share of the others.
    mined = store(held.select(F.concat("items", labels).alias("items")), spark, "url-items")
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, LEAST_URLS / max(1, mined.count())), minConfidence=LEAST_CONFIDENCE).fit(mined)
    found = (model.associationRules.where(F.col("consequent")[0] == BLOCK)
             .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"))
    rules = smallest_rules(store(found, spark, "found-rules")).withColumn("rule", F.monotonically_increasing_id())
    together = merged.groupBy("item").agg(F.array_sort(F.collect_set("token")).alias("part"))
    return store(rules.select("rule", "confidence", "support", F.explode("tokens").alias("item")).join(together, "item")
                 .groupBy("rule", "confidence", "support").agg(F.array_sort(F.collect_list("part")).alias("parts"))
                 .select("rule", "parts", "confidence", "support"), spark, "url-rules")


def smallest_rules(rules: DataFrame) -> DataFrame:
    """The rules of which no part is a rule with at least their confidence.

    Goes from short rules to long ones: what is left of a length stays, and
    longer rules that it makes needless are dropped.
    """
    spark = rules.sparkSession
    kept = rules.limit(0)
    while (length := rules.agg(F.min(F.size("tokens"))).first()[0]) is not None:
        level = rules.where(F.size("tokens") == length)
        kept = kept.union(level)
        part = level.select(F.col("tokens")[0].alias("token"), F.col("tokens").alias("part"), F.col("confidence").alias("least"))
        longer = rules.where(F.size("tokens") > length)
        needless = (longer.select("tokens", "confidence", F.explode("tokens").alias("token")).join(part, "token")
                    .where((F.col("least") >= F.col("confidence")) & (F.size(F.array_except("part", "tokens")) == 0)).select("tokens"))
        rules = store(longer.join(needless, "tokens", "left_anti"), spark, "longer-rules")
    return store(kept, spark, "rules")


def matched_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values that hold a token of every part of some rule."""
    index = (rules.select("rule", F.size("parts").alias("n"), F.posexplode("parts").alias("part", "tokens"))
             .select("rule", "n", "part", F.explode("tokens").alias("token")))
    return (urls.select("url").distinct().select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
            .join(bounded_broadcast(index), "token")
            .groupBy("url", "rule").agg(F.size(F.collect_set("part")).alias("held"), F.first("n").alias("n"))
            .where("held = n").select("url").distinct())


def judge_urls(pages: DataFrame, curated: dict[str, str], mined: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``curated`` maps rules to ``allow`` or ``block``; where none fits, a URL is
    blocked if a mined rule matches. A URL that is null or has no host is
    allowed unless its other tokens match. Further columns are ignored.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    verdicts = F.create_map(*(F.lit(x) for item in (curated or {"": ""}).items() for x in item))
    blocked = matched_urls(pages, mined).withColumn("blocked", F.lit(True))
    return (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
            .withColumn("rule", curated_rule(F.col("host"), F.col("path"), curated))
            .join(blocked, "url", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(verdicts[F.col("rule")], F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict")))
