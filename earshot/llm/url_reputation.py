"""Which pages to fetch or keep, by fixed rules first and by their host's reputation otherwise.

Reputation comes from pages whose outcome is known. A host with few such
pages borrows from its registered domain, and that from its public suffix: each level's good share has a
beta prior centred on its parent, as strong as the spread between siblings
in the whole table suggests. A host is blocked when even the upper bound of its posterior is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.common import ascii_lower, load

# (verdict, rule): a host with all its subdomains, then how the path begins. The longest rule that fits decides.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Public suffixes of two labels; all others have one. Anyone may register a name below them.
TWO_LABEL_SUFFIXES = (
    "ac.jp", "ac.nz", "ac.uk", "co.id", "co.il", "co.in", "co.jp", "co.ke", "co.kr", "co.nz", "co.th", "co.uk", "co.za",
    "com.ar", "com.au", "com.bd", "com.br", "com.cn", "com.co", "com.eg", "com.hk", "com.mx", "com.my", "com.ng", "com.pe",
    "com.ph", "com.pk", "com.sa", "com.sg", "com.tr", "com.tw", "com.ua", "com.vn", "edu.au", "edu.cn", "gov.au", "gov.br",
    "gov.cn", "gov.in", "gov.uk", "ne.jp", "net.au", "net.br", "net.cn", "net.nz", "net.uk", "or.jp", "or.kr", "org.au",
    "org.br", "org.cn", "org.nz", "org.uk", "org.za",
)
BOUND_DEVIATIONS = 2.0
LEAST_GOOD = 0.5
LEVELS = ("suffix", "domain", "host")


def url_part(url: Column, part: int) -> Column:
    """Host (1) or path (2); empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def rule_verdict(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of ``verdict`` and ``rule``, or NULL."""
    cases = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        cases.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*cases)


def _level(name: str, level: str, suffixes: tuple[str, ...]) -> Column:
    """The registered ``domain`` or public ``suffix`` of the host or domain in column ``name``."""
    labels = 2 if level == "domain" else 1
    return F.when(F.substring_index(name, ".", -2).isin(*suffixes), F.substring_index(name, ".", -labels - 1)).otherwise(
        F.substring_index(name, ".", -labels))


def _with_levels(df: DataFrame, suffixes: tuple[str, ...]) -> DataFrame:
    return df.withColumns({level: _level("host", level, suffixes) for level in ("domain", "suffix")})


def host_reputation(outcomes: DataFrame, suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """``good_share`` and ``upper_bound`` per ``host`` from rows ``(host, good)``, with the parents' values for new hosts.

    Returns one row per host, domain and suffix: ``level``, ``name``, ``good_share``, ``upper_bound``.
    Rows with a NULL outcome are ignored; an empty table gives no rows.
    """
    hosts = _with_levels(outcomes.filter("host is not null and good is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("good").cast("double")).alias("k")), suffixes).checkpoint()
    parent = hosts.agg(((F.sum("k") + 1) / (F.sum("n") + 2)).alias("share")).withColumn("name", F.lit("")).filter("share is not null")
    result = None
    for level in LEVELS:
        above = {"suffix": F.lit(""), "domain": _level("name", "suffix", suffixes), "host": _level("name", "domain", suffixes)}[level]
        here = hosts.groupBy(F.col(level).alias("name")).agg(F.sum("n").alias("n"), F.sum("k").alias("k")).withColumn("parent", above)
        here = here.join(parent.select(F.col("name").alias("parent"), F.col("share").alias("prior")), "parent")
        # Moments of a beta-binomial: what siblings differ beyond chance gives the prior's weight in pages.
        p, n = F.col("prior"), F.col("n")
        chance, spread = F.sum(n * p * (1 - p)), F.sum((F.col("k") - n * p) ** 2)
        extra = (spread - chance) / F.sum(n * (n - 1) * p * (1 - p))
        weight = here.agg(F.greatest(F.lit(0.5), F.least(F.lit(1000.0), F.coalesce(1 / F.nullif(F.greatest(extra, F.lit(0.0)), F.lit(0.0)) - 1, F.lit(1000.0)))).alias("weight"))
        a, total = F.col("weight") * p + F.col("k"), F.col("weight") + n
        share = a / total
        parent = here.crossJoin(F.broadcast(weight)).select(  # one row
            F.lit(level).alias("level"), "name", share.alias("share"),
            (share + BOUND_DEVIATIONS * F.sqrt(share * (1 - share) / (total + 1))).alias("upper_bound")).checkpoint()
        result = parent if result is None else result.unionAll(parent)
    return result.withColumnRenamed("share", "good_share")


def judge_urls(pages: DataFrame, outcomes: DataFrame, id_column: str = "page_id", url_column: str = "url",
               suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``good_share``.

    Pages of hosts without known outcomes are judged by their domain, then their suffix; pages without any are allowed.
    A URL that is NULL or has no ``://`` has an empty host and path.
    """
    known = host_reputation(outcomes, suffixes).checkpoint()
    url = F.col(url_column)
    judged = _with_levels(pages.select(F.col(id_column).alias("id"), ascii_lower(url_part(url, 1)).alias("host"), url_part(url, 2).alias("path")), suffixes)
    judged = judged.withColumn("ruled", rule_verdict(F.col("host"), F.col("path")))
    for level in LEVELS:
        one = known.filter(F.col("level") == level).select(
            F.col("name").alias(level), F.struct("good_share", "upper_bound").alias(f"of_{level}"))
        judged = judged.join(one, level, "left")
    best = F.coalesce(*(F.col(f"of_{level}") for level in reversed(LEVELS)))
    learned = F.when(best["upper_bound"] < LEAST_GOOD, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_column), "host", "path", F.col("ruled.rule").alias("rule"),
                         F.coalesce("ruled.verdict", learned).alias("verdict"), best["good_share"].alias("good_share"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes are the quality labels of the documents that pages were made into; a page's path ends in its document's id."""
    pages = load(spark, root, "pages")
    made = pages.select(ascii_lower(url_part(F.col("url"), 1)).alias("host"),
                        F.expr("try_cast(regexp_extract(url, '://[^/?#]*/[^/?#]*/([0-9]+)', 1) as bigint)").alias("doc_id"))
    labels = load(spark, root, "labels").select("doc_id", F.col("quality").alias("good"))
    return judge_urls(pages, made.join(labels, "doc_id").select("host", "good"))
