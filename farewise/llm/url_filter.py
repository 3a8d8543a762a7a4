"""Block and allow decisions for pages, shared by all addresses of the same page.

Rules name a host with its subdomains and the start of a path. Pages that
redirect or point to a canonical address belong together with it: a decision
on one address holds for its aliases too, unless they have a rule of their own.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.llm.components import connected_components
from farewise.llm.storage import materialise
from farewise.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: Host, start of the path, verdict.
SITE_RULES = (("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW))
_TAG = r"(?i)<(?:link|meta)\b[^>]*>"
_POINTS = r"""(?i)\brel\s*=\s*["']?[^"'>]*\bcanonical\b|\bhttp-equiv\s*=\s*["']?refresh\b"""
_TARGET = r"""(?i)\b(?:href|url)\s*=\s*["']?([^"'>\s]+)"""


def host_of(url: Column) -> Column:
    """Host with A to Z in lower case; empty for a null or an address without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_key(url: Column) -> Column:
    """What names the page: the address without scheme and fragment; null if it has no host. An empty path is ``/``."""
    host = host_of(url)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(host != "", F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))))


def _without_dots(address: Column) -> Column:
    """A path with what follows it, after the steps ``.`` and ``..`` are taken."""
    path = F.regexp_extract(address, r"(?s)^/([^?#]*)", 1)
    steps = F.split(path, "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda held, step: (
        F.when(step == "..", F.slice(held, 1, F.greatest(F.size(held) - 1, F.lit(0))))
        .when(step == ".", held).otherwise(F.concat(held, F.array(step)))))
    folder = F.when(path.rlike(r"(^|/)\.\.?$"), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    plain = F.concat(F.lit("/"), F.array_join(F.concat(taken, folder), "/"), F.regexp_extract(address, r"(?s)^[^?#]*(.*)", 1))
    return F.when(address.rlike(r"^[^?#]*/\.\.?(/|[?#]|$)"), plain).otherwise(address)


def link_targets(url: Column, html: Column) -> Column:
    """Full addresses that the page redirects to or calls canonical."""
    def absolute(tag: Column) -> Column:
        to = F.replace(F.regexp_extract(tag, _TARGET, 1), F.lit("&amp;"), F.lit("&"))
        path = F.when(path_of(url) == "", "/").otherwise(path_of(url))
        folder = F.regexp_replace(path, r"[^/]*$", "")
        here = F.when(to.startswith("/"), to).when(to.startswith("?"), F.concat(path, to)).otherwise(F.concat(folder, to))
        return (F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), to)
                .when(to.startswith("//"), F.concat(F.lit("http:"), to))
                .when(to.startswith("#"), url)
                .when(to != "", F.concat(F.lit("http://"), host_of(url), _without_dots(here))))

    tags = F.filter(F.regexp_extract_all(html, F.lit(_TAG), F.lit(0)), lambda tag: tag.rlike(_POINTS))
    return F.array_compact(F.transform(tags, absolute))


def with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` to rows with ``host`` and ``path``: those of the
    longest rule that fits, else null; allow wins between equal rules.

    Rules are looked up once per distinct host, so a busy host costs no more than others.
    """
    labels = F.split("host", r"\.")
    longest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1  # longer endings fit no rule
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest))),
                           lambda i: F.array_join(F.slice(labels, -i, i), "."))
    listed = rules.select(F.col("host").alias("suffix"), F.col("path").alias("start"), "verdict")
    by_host = (urls.select("host").distinct().select("host", F.explode(suffixes).alias("suffix"))
               .join(listed, "suffix")
               .groupBy("host").agg(F.collect_list(F.struct(
                   F.length(F.concat("suffix", "start")).alias("length"), (F.col("verdict") == ALLOW).alias("allow"),
                   F.concat("suffix", "start").alias("rule"), "start", "verdict")).alias("_rules")))
    best = F.array_max(F.filter("_rules", lambda r: F.col("path").startswith(r["start"])))
    return (urls.join(materialise(by_host, "host-rules"), "host", "left")
            .withColumn("_best", best)
            .select(*urls.columns, F.col("_best.rule").alias("rule"), F.col("_best.verdict").alias("rule_verdict")))


def judge_pages(pages: DataFrame, rules: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row per page: id, host, path, rule, verdict and ``inherited``.

    A page without a fitting rule takes the verdict of its aliases: allow if a
    rule allows any of them, else block if a rule blocks one, else allow. Pages
    without an address or text have no aliases. Rows that repeat an id are each
    judged; other columns are ignored. Pages are told apart by a 64-bit hash.
    """
    url, target = F.col("url"), F.col("target")
    key = F.xxhash64(page_key(url))
    found = (pages.where(page_key(url).isNotNull())
             .withColumn("targets", link_targets(url, F.col("html"))).select("url", F.explode("targets").alias("target")))
    links = materialise(found.where(page_key(target).isNotNull()).select(
        "url", "target", key.alias("a"), F.xxhash64(page_key(target)).alias("b")), "page-links")
    ends = links.select(F.col("a").alias("node"), "url").union(links.select("b", "target")).distinct()
    judged = with_rule(ends.select("node", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), rules)
    groups = connected_components(links.select("a", "b"))
    shared = (judged.join(groups, "node").groupBy("component")
              .agg(F.max((F.col("rule_verdict") == ALLOW).cast("int")).alias("allowed"),
                   F.count("rule_verdict").alias("decided")).where("decided > 0")
              .select("component", F.when(F.col("allowed") == 1, ALLOW).otherwise(BLOCK).alias("inherited")))
    aliases = materialise(groups.join(shared, "component").select("node", "inherited"), "alias-verdicts")
    urls = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"),
                        F.when(page_key(url).isNotNull(), key).alias("node"))
    return (with_rule(urls, rules).join(aliases, "node", "left")
            .select(id_col, "host", "path", "rule",
                    F.coalesce("rule_verdict", "inherited", F.lit(ALLOW)).alias("verdict"), "inherited"))


def page_verdicts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether a crawler may keep each page, by the site rules and the page's aliases."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_pages(read_table(spark, sf_dir, "pages"), rules)
