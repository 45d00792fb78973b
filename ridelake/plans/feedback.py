"""Rider comments: cleaning, word statistics and near-duplicate detection.

Text is brought to Unicode NFC first (the only Python step, an Arrow-batched
pandas UDF), so decomposed and precomposed accents compare equal; every
other step is a JVM expression or a Spark aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.text import nfc, words
from ridelake.session import checkpointed
from ridelake.sources.tables import Tables

# Contact-detail patterns (Java regular expressions).
EMAIL_RUN = r"(?<![^\s\p{Z}])[^\s\p{Z}]*@[^\s\p{Z}]*\.[^\s\p{Z}]*"
PHONE_RUN = r"(?=[+0-9])(?=(?:[ +\-()]*[0-9]){7})[0-9 +\-()]*[0-9]"
WHITESPACE_RUN = r"[\s\p{Z}]+"


def clean_comment(text):
    """NFC text with e-mails and phone numbers masked and white space collapsed."""
    masked = F.regexp_replace(nfc(text), EMAIL_RUN, "[email]")
    masked = F.regexp_replace(masked, PHONE_RUN, "[phone]")
    return F.trim(F.regexp_replace(masked, WHITESPACE_RUN, " "))


def cleaned_feedback(feedback: DataFrame) -> DataFrame:
    rows = feedback.select("feedback_id", "trip_id", "stars",
                           F.lower(F.trim("lang")).alias("lang"),
                           clean_comment(F.col("comment")).alias("comment_clean"))
    rows = rows.filter(F.length("comment_clean") > 0)
    return rows.withColumn("n_words", F.size(F.split("comment_clean", " ")).cast("int"))


def feedback_clean(spark: SparkSession, base: str) -> DataFrame:
    """Normalized comments with contact details masked; empty comments dropped."""
    return cleaned_feedback(Tables(spark, base).feedback)


def lang_norm(lang):
    cleaned = F.lower(F.trim(lang))
    return F.when(F.coalesce(F.length(cleaned), F.lit(0)) > 0, cleaned).otherwise(F.lit("unknown"))


def comment_words(feedback: DataFrame) -> DataFrame:
    """(feedback_id, lang_norm, words) for rows with a comment."""
    return (feedback.filter(F.col("comment").isNotNull())
            .select("feedback_id", lang_norm(F.col("lang")).alias("lang_norm"),
                    words(nfc(F.col("comment"))).alias("words")))


def feedback_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies per language: occurrences and comments containing each word.

    Occurrences are first counted per (comment, word), so the second
    aggregation needs no distinct count; both combine map-side, so a very
    common word is no hot spot.
    """
    per_comment = (comment_words(Tables(spark, base).feedback)
                   .select("feedback_id", "lang_norm", F.explode("words").alias("word"))
                   .groupBy("lang_norm", "word", "feedback_id")
                   .agg(F.count(F.lit(1)).alias("k")))
    return (per_comment.groupBy("lang_norm", "word")
            .agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("n_comments")))


def shingle_sets(feedback: DataFrame, size: int = 3) -> DataFrame:
    """(feedback_id, shingles): distinct consecutive word ``size``-grams, sorted.

    Comments with fewer than ``size`` words use their set of words; comments
    without words are dropped.
    """
    w = comment_words(feedback).filter(F.size("words") > 0)
    grams = F.transform(F.sequence(F.lit(0), F.size("words") - size),
                        lambda i: F.array_join(F.slice("words", i + 1, size), " "))
    sh = F.when(F.size("words") >= size, grams).otherwise(F.col("words"))
    return w.select("feedback_id", F.array_sort(F.array_distinct(sh)).alias("shingles"))


# MinHash banding: BANDS bands of ROWS hashes each.  A pair with Jaccard J
# becomes a candidate with probability 1 - (1 - J**ROWS)**BANDS: 0.98 at 0.8.
BANDS = 10
ROWS = 5
# A prime below the products of hash and factor, so that every hash orders shingles anew.
MODULUS = (1 << 31) - 1


def _hash_params(n: int, seed: int = 7):
    import random

    rng = random.Random(seed)
    return [(rng.randrange(1, 1 << 30), rng.randrange(0, 1 << 30)) for _ in range(n)]


def near_duplicate_pairs(feedback: DataFrame, threshold: float = 0.7,
                         bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs (feedback_a < feedback_b) of comments with shingle Jaccard >= threshold.

    Identical shingle sets are collapsed first, so copies never enter the
    banding step; MinHash signatures come from one exploded row per
    shingle with ``bands * rows`` codegen'd linear hash columns, aggregated
    by minimum.  Candidates from shared band buckets are then checked with
    the exact Jaccard of their shingle sets.

    Every table joined here grows with the comments.  Their estimated sizes
    are those of compressed files, far too low for arrays of shingles, so the
    joins are told to sort and merge: none is to gather a table in the driver.
    """
    sets = checkpointed(shingle_sets(feedback))
    groups = checkpointed(sets.groupBy("shingles").agg(F.min("feedback_id").alias("set_id")))
    members = sets.join(groups.hint("merge"), "shingles").select("feedback_id", "set_id")
    n_hash = bands * rows
    params = _hash_params(n_hash)
    base_hash = F.xxhash64("sh").bitwiseAND(F.lit((1 << 30) - 1))
    exploded = groups.select("set_id", F.explode("shingles").alias("sh"))
    hashed = exploded.select("set_id", *[
        F.pmod(base_hash * F.lit(a) + F.lit(b), F.lit(MODULUS)).alias(f"h{i}")
        for i, (a, b) in enumerate(params)])
    sig = hashed.groupBy("set_id").agg(*[F.min(f"h{i}").alias(f"h{i}") for i in range(n_hash)])
    band_keys = F.array(*[F.struct(F.lit(b).alias("band"),
                                   F.xxhash64(*[F.col(f"h{b * rows + j}") for j in range(rows)])
                                   .alias("key"))
                          for b in range(bands)])
    buckets = sig.select("set_id", F.explode(band_keys).alias("bk")).select(
        "set_id", "bk.band", "bk.key")
    buckets = checkpointed(buckets)
    cand = (buckets.alias("x").join(buckets.alias("y").hint("merge"), ["band", "key"])
            .filter(F.col("x.set_id") < F.col("y.set_id"))
            .select(F.col("x.set_id").alias("sa"), F.col("y.set_id").alias("sb"))
            .distinct())
    sh_a = groups.select(F.col("set_id").alias("sa"), F.col("shingles").alias("a_sh"))
    sh_b = groups.select(F.col("set_id").alias("sb"), F.col("shingles").alias("b_sh"))
    inter = F.size(F.array_intersect("a_sh", "b_sh"))
    union = F.size("a_sh") + F.size("b_sh") - inter
    scored = (cand.join(sh_a.hint("merge"), "sa").join(sh_b.hint("merge"), "sb")
              .withColumn("similarity", inter / union)
              .filter(F.col("similarity") >= threshold)
              .select("sa", "sb", "similarity"))
    ma = members.select(F.col("feedback_id").alias("p"), F.col("set_id").alias("sa"))
    mb = members.select(F.col("feedback_id").alias("q"), F.col("set_id").alias("sb"))
    across = scored.join(ma.hint("merge"), "sa").join(mb.hint("merge"), "sb").select("p", "q", "similarity")
    within = (ma.join(mb.hint("merge"), ma["sa"] == mb["sb"]).filter(F.col("p") < F.col("q"))
              .select("p", "q", F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(within)
    return pairs.select(F.least("p", "q").alias("feedback_a"),
                        F.greatest("p", "q").alias("feedback_b"), "similarity")


def feedback_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of near-identical rider comments (copies, spam, templates)."""
    return near_duplicate_pairs(Tables(spark, base).feedback)


FEEDBACK_WORD_COUNTS_SQL = """
WITH w AS (
  SELECT feedback_id,
         CASE WHEN length(lower(trim(lang))) > 0 THEN lower(trim(lang)) ELSE 'unknown' END AS lang_norm,
         unnest(regexp_split_to_array(lower(nfc_normalize(comment)), '[^\\p{L}\\p{Nd}]+')) AS word
  FROM feedback WHERE comment IS NOT NULL)
SELECT lang_norm, word, count(*) AS n, count(DISTINCT feedback_id) AS n_comments
FROM w WHERE word <> '' GROUP BY 1, 2
"""
