"""Which URLs to keep: listed sites by rule, all others by gradient-boosted trees on the URL's own letters.

The trees learn from URLs whose verdict is known, such as those that a rule covers. They see no words, only
lengths, depths, digits, entropy, parameters and how common the URL's suffix is, so they judge unseen hosts too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Verdicts of sites, by host and start of the path.
SITE_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
#: Score from which a page without a rule is blocked.
BLOCK_FROM = 0.5
#: URLs with a known verdict that training reads at most; chosen by a hash of the URL.
TRAINING_URLS = 200_000
TREES, DEPTH = 20, 4
#: Share of all URLs from which a suffix has statistics of its own, so there are at most a thousand.
COMMON_SUFFIX = 0.001
#: URLs that a suffix's share of blocked ones counts besides its own, at the average of all.
PRIOR_URLS = 20.0

_URL = r"(?s)://([^/?#]*)([^?#]*)"
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "host_digit_ratio",
            "hyphens", "entropy", "host_entropy", "parameters", "query_length", "has_fragment", "is_secure",
            "suffix_share", "suffix_blocked"]


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What stands between the host and ``?``, ``#`` or the end; empty without a host."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it, and whose path starts ``path``; else null.

    ``rules`` is a short list, tried one after the other.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, _, start = rule.partition("/")
        found = F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}"),
                       F.lit(rule)).otherwise(found)
    return found


def known_verdict(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """Whether a page is blocked, for pages of sites that ``rules`` name; null for all others.

    Someone who blocks parts of a site has seen the rest of it, so what no rule blocks there is allowed.
    """
    sites = {rule.partition("/")[0] for rule in rules}
    is_listed = F.lit(False)
    for site in sorted(sites):
        is_listed = is_listed | (host == site) | host.endswith(f".{site}")
    blocked = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    return F.when(is_listed, F.coalesce(rule_for(host, path, rules).isin(blocked), F.lit(False)))


def _entropy(text: Column) -> Column:
    """Bits per letter of ``text``: letters are sorted, and equal ones counted in one pass."""
    letters = F.concat(F.array_sort(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))), F.array(F.lit("")))
    start = F.struct(F.lit("").alias("letter"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum"))

    def count(state: Column, letter: Column) -> Column:
        same = state["letter"] == letter
        ended = F.when(same | (state["run"] == 0), F.lit(0.0)).otherwise(state["run"] * F.log2(state["run"]))
        return F.struct(letter.alias("letter"), F.when(same, state["run"] + 1.0).otherwise(F.lit(1.0)).alias("run"),
                        (state["sum"] + ended).alias("sum"))

    size = F.char_length(text)
    return F.when(size > 0, F.log2(size) - F.aggregate(letters, start, count, lambda state: state["sum"]) / size
                  ).otherwise(F.lit(0.0))


def _count(text: Column, letters: str) -> Column:
    """How many of ``letters`` stand in ``text``."""
    return (F.char_length(text) - F.char_length(F.translate(text, letters, ""))).cast("double")


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe how ``url`` is written. A null url counts as empty."""
    url = F.coalesce(url, F.lit(""))
    host, path = host_of(url), path_of(url)
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    length, host_length = F.char_length(url).cast("double"), F.char_length(host).cast("double")
    return {
        "url_length": length,
        "host_length": host_length,
        "path_length": F.char_length(path).cast("double"),
        "host_depth": _count(host, "."),
        "path_depth": _count(path, "/"),
        "digit_ratio": _count(url, "0123456789") / F.greatest(length, F.lit(1.0)),
        "host_digit_ratio": _count(host, "0123456789") / F.greatest(host_length, F.lit(1.0)),
        "hyphens": _count(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": F.when(query == "", F.lit(0.0)).otherwise(_count(query, "&") + 1.0),
        "query_length": F.char_length(query).cast("double"),
        "has_fragment": url.contains("#").cast("double"),
        "is_secure": F.lower(F.substring(url, 1, 8)).startswith("https://").cast("double"),
    }


def suffix_statistics(urls: DataFrame) -> DataFrame:
    """``suffix``, its share of all ``urls`` (url, is_blocked) and of blocked ones among those with a verdict.

    Only suffixes of at least one URL in a thousand have a row. The null row stands for all others.
    """
    found = F.when(F.col("is_blocked"), 1.0).when(~F.col("is_blocked"), 0.0)
    counts = urls.groupBy(_suffix(host_of(F.col("url"))).alias("suffix")).agg(
        F.count(F.lit(1)).alias("n"), F.count(found).alias("known"), F.coalesce(F.sum(found), F.lit(0.0)).alias("blocked"))
    whole = counts.agg(F.sum("n").alias("all_n"), F.coalesce(F.sum("blocked") / F.sum("known"), F.lit(0.5)).alias("average"))
    rates = counts.crossJoin(F.broadcast(whole)).where(F.col("n") >= COMMON_SUFFIX * F.col("all_n")).select(
        "suffix", (F.col("n") / F.col("all_n")).alias("suffix_share"),
        ((F.col("blocked") + PRIOR_URLS * F.col("average")) / (F.col("known") + PRIOR_URLS)).alias("suffix_blocked"))
    return rates.where("suffix is not null").unionByName(
        whole.select(F.lit(None).cast("string").alias("suffix"), F.lit(0.0).alias("suffix_share"),
                     F.col("average").alias("suffix_blocked")))


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, or none if all known verdicts were ``only``; and the statistics of common suffixes."""

    trees: PipelineModel | None
    only: str
    suffixes: dict[str | None, tuple[float, float]]

    def features(self, url: Column) -> list[Column]:
        """All features of ``url``, named."""
        suffix = _suffix(host_of(url))
        known = [(name, *values) for name, values in self.suffixes.items() if name is not None]
        columns = lexical_features(url)
        for i, feature in ((1, "suffix_share"), (2, "suffix_blocked")):
            rest = F.lit(self.suffixes[None][i - 1])
            table = [part for row in known for part in (F.lit(row[0]), F.lit(row[i]))]
            columns[feature] = F.coalesce(F.try_element_at(F.create_map(*table), suffix), rest) if known else rest
        return [columns[name].alias(name) for name in FEATURES]


def fit(urls: DataFrame, max_urls: int = TRAINING_URLS) -> UrlModel:
    """Train on the rows of ``urls`` (url, is_blocked) whose ``is_blocked`` isn't null.

    Suffixes are counted over all rows. At most ``max_urls`` rows are learned from, chosen by a hash of the
    url. If every known verdict is the same, so is every prediction; without any, all are allowed.
    """
    urls = urls.select(F.coalesce("url", F.lit("")).alias("url"), F.col("is_blocked").cast("boolean"))
    suffixes = {r.suffix: (r.suffix_share, r.suffix_blocked) for r in suffix_statistics(urls).collect()}
    known = urls.where("is_blocked is not null")
    verdicts = {r.is_blocked for r in known.select("is_blocked").distinct().collect()}
    if len(verdicts) < 2:
        return UrlModel(None, BLOCK if verdicts == {True} else ALLOW, suffixes)
    empty = UrlModel(None, ALLOW, suffixes)
    chosen = known.orderBy(F.xxhash64("url"), "url").limit(max_urls).select(
        F.col("is_blocked").cast("double").alias("label"), *empty.features(F.col("url"))).persist()
    try:
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=5, featuresCol="_features", labelCol="label")
        stages = [VectorAssembler(inputCols=FEATURES, outputCol="_features")]
        stages.append(trees.fit(stages[0].transform(chosen)))
    finally:
        chosen.unpersist()
    return UrlModel(PipelineModel(stages), "", suffixes)


def judge(pages: DataFrame, model: UrlModel, rules: dict[str, str] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``block_score`` (0 to 1) and ``verdict`` of their ``url``.

    The longest fitting rule decides; a page without one is blocked from ``BLOCK_FROM`` on. A null url has
    an empty host and path. Existing columns of these names are replaced, all others kept.
    """
    url, rules = F.col("url"), rules or {}
    pages = pages.drop("host", "path", "rule", "block_score", "verdict")
    if model.trees is None:
        scored = pages.withColumn("block_score", F.lit(1.0 if model.only == BLOCK else 0.0))
    else:
        packed = pages.select(F.struct("*").alias("_page"), *model.features(url))
        scored = model.trees.transform(packed).select(
            "_page.*", vector_to_array("probability")[1].alias("block_score"))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    by_score = F.when(F.col("block_score") >= BLOCK_FROM, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return (scored.withColumn("host", host_of(url)).withColumn("path", path_of(url))
            .withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
            .withColumn("verdict", F.coalesce(by_rule, by_score)))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict; the trees learn from pages of the sites that the rules name."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    known = known_verdict(host_of(F.col("url")), path_of(F.col("url")), SITE_RULES)
    model = fit(pages.select("url", known.alias("is_blocked")))
    return judge(pages, model, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")
