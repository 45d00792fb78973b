"""URL filter: host and path rules first, gradient-boosted trees for the rest.

Rules allow or block a host, its subdomains and the paths below a prefix; the
longest rule that fits decides.  URLs that no rule fits are judged by trees
trained on labelled URLs, from lexical features alone: lengths, depth, digit
ratio, character entropy, parameter counts and how often URLs with the same
host suffix were blocked.  All of it is DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import checkpointed
from ridelake.sources.tables import table_path

# (verdict, host, path prefix)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SUFFIX_LABELS = (1, 2)
FEATURES = ["n_chars", "host_chars", "host_labels", "depth", "digit_ratio", "entropy", "parameters",
            "hyphens"] + [f"blocked_{n}" for n in SUFFIX_LABELS]
# A suffix starts from this many imagined URLs with the overall share of blocks.
SUFFIX_PRIOR = 20


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path from the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    fits = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(prefix),
                   F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, name, prefix in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))]
    return F.coalesce(*fits)


def count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters, in bits."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    letters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(letters, F.lit(0.0), lambda sum, c: sum - share(c) * F.log2(share(c)))


def suffix(host: Column, labels: int) -> Column:
    return F.substring_index(host, ".", -labels)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that need no training to rows with url, host and path."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.select(
        "*", F.length(url).cast("double").alias("n_chars"), F.length("host").alias("host_chars"),
        (count_of(F.col("host"), ".") + 1).alias("host_labels"),
        count_of(F.col("path"), "/").alias("depth"),
        (count_of(url, "0123456789") / F.greatest(F.length(url), F.lit(1))).alias("digit_ratio"),
        entropy(url).alias("entropy"),
        F.when(query == "", 0).otherwise(count_of(query, "&") + 1).alias("parameters"),
        count_of(F.col("host"), "-").alias("hyphens"))


class UrlModel:
    """Trees and suffix statistics trained from labelled URLs."""

    def __init__(self, labelled: DataFrame, sample_size: int = 20_000, trees: int = 12):
        """Train on at most ``sample_size`` rows (url, host, path, label 0 or 1), picked by hash."""
        sample = (labelled.select("url", "host", "path", F.col("label").cast("double").alias("label"))
                  .orderBy(F.xxhash64("url"), "url").limit(sample_size))
        sample = checkpointed(lexical_features(sample))
        self.share = sample.agg(F.avg("label")).first()[0]
        self.trees = None
        if self.share is None or self.share in (0.0, 1.0):
            return
        self.suffixes = [
            checkpointed(sample.groupBy(suffix(F.col("host"), n).alias(f"suffix_{n}"))
                         .agg(((F.sum("label") + SUFFIX_PRIOR * self.share)
                               / (F.count("label") + SUFFIX_PRIOR)).alias(f"blocked_{n}")))
            for n in SUFFIX_LABELS]
        classifier = GBTClassifier(maxIter=trees, maxDepth=4, seed=7, labelCol="label")
        self.trees = classifier.fit(self._vectors(sample))

    def _vectors(self, rows: DataFrame) -> DataFrame:
        for n, rates in zip(SUFFIX_LABELS, self.suffixes):
            # At most one row per sampled URL, so it may be broadcast.
            rows = (rows.withColumn(f"suffix_{n}", suffix(F.col("host"), n))
                    .join(F.broadcast(rates), f"suffix_{n}", "left")
                    .fillna(self.share, [f"blocked_{n}"]))
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a URL is to be blocked."""
        if self.trees is None:
            return urls.withColumn("score", F.lit(self.share or 0.0))
        scored = self.trees.transform(self._vectors(lexical_features(urls)))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("score"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Verdict on every URL; the URLs that rules decide are the labelled ones.

    Returns one row per row of ``pages``: page_id, host, path, rule, verdict
    and score.  Null URLs and URLs without ``://`` have an empty host and path
    and are judged by the trees.  If all labels are equal or there are none,
    the trees are replaced by that share (nothing labelled: allow).
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("found", match_rule(F.col("host"), F.col("path"), rules))
    labelled = (ruled.filter(F.col("found").isNotNull())
                .withColumn("label", (F.col("found.verdict") == "block").cast("int")))
    judged = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return UrlModel(labelled).score(ruled).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", judged).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(spark.read.parquet(table_path(base, "pages")))
