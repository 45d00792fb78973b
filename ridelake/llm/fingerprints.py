"""SpotSigs fingerprints: chains of content words that follow common words.

Common words such as "the" are spread evenly through running text, so the
content words after them sample it in places that small edits leave alone.
Each run of common words opens a chain with the content words that follow;
the hashes of all chains are a text's signature.  Signatures are compared by
Jaccard similarity, and only where their sizes allow the wanted similarity.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.graph import connected_components
from ridelake.session import checkpointed

# Common words (anchors) of English, German, French and Spanish.
ANCHORS = ("a an and are as at be by for from in is it of on that the this to was with "
           "das dem den der des die ein eine ist mit nicht sich und von zu "
           "au dans du est et la le les pour que qui un une "
           "con de del el en las los para por se su y").split()
CHAIN_WORDS = 3


def let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once per row."""
    return F.transform(F.array(value), body)[0]


def signature(text: Column) -> Column:
    """Sorted distinct 32-bit hashes of a text's chains.

    Null texts and texts without a letter or digit have an empty signature.  A
    text without a common word, or with too few words behind it, is one chain.
    """
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))
    # "on the mat" becomes "on~the~mat": a content word carries the anchors before it.
    marked = F.regexp_replace(plain, rf"(?<![^ ~])({'|'.join(ANCHORS)}) ", "$1~")

    def chains(tokens: Column) -> Column:
        def from_words(words: Column) -> Column:
            rest = [F.slice(words, at + 1, F.greatest(F.size(words) - at, F.lit(0)))
                    for at in range(1, CHAIN_WORDS)]
            follow = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: F.concat(x, F.lit(" "), y)), rest)
            opened = F.zip_with(tokens, follow, lambda token, after: F.when(
                F.contains(token, F.lit("~")) & after.isNotNull(), F.hash(token, after)))
            return F.array_distinct(F.array_compact(opened))
        return let(F.transform(tokens, lambda t: F.substring_index(t, "~", -1)), from_words)

    found = let(F.split(marked, " "), chains)
    whole = F.when(plain == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(plain)))
    return F.array_sort(let(found, lambda f: F.when(F.size(f) > 0, f).otherwise(whole)))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signatures; 0 where their sizes rule out ``least``.

    Two empty signatures are alike.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when(small < F.lit(least) * large, 0.0)
            .otherwise(shared / (F.size(a) + F.size(b) - shared)))


def fingerprint(signature: Column) -> Column:
    """A signature as text: eight hexadecimal digits for each chain."""
    return F.array_join(F.transform(signature, lambda h: F.lpad(F.hex(F.pmod(
        h.cast("long"), F.lit(1 << 32))), 8, "0")), "")


def compare_texts(rows: DataFrame) -> DataFrame:
    """Fingerprint ``text`` and ``edited_text``, and compare them and the text ``next_text``.

    Adds fingerprint, edited_fingerprint, near_edited and near_next (0 to 1)
    to the other columns, and drops the texts.
    """
    texts = {"own": "text", "edited": "edited_text", "next": "next_text"}
    signed = rows.select("*", *[signature(F.col(c)).alias(f"{n}_signature") for n, c in texts.items()])
    own, edited, following = (F.col(f"{n}_signature") for n in texts)
    return signed.select(
        *[c for c in rows.columns if c not in texts.values()],
        fingerprint(own).alias("fingerprint"), fingerprint(edited).alias("edited_fingerprint"),
        likeness(own, edited).alias("near_edited"), likeness(own, following).alias("near_next"))


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Classes of documents whose signatures are at least ``least`` alike.

    Equal signatures share a representative.  A representative looks for
    partners through its first chains, which a partner must share, in its own
    band of signature sizes and the next larger one: sizes further apart
    cannot be alike.  Returns doc_id and class_id, the smallest doc_id of the
    class; documents without a signature or a doc_id are left out.
    """
    signed = checkpointed(docs.select("doc_id", signature(F.col("text")).alias("s"))
                          .filter("doc_id IS NOT NULL AND size(s) > 0")
                          .withColumn("key", F.sha2(fingerprint(F.col("s")), 256)))
    firsts = checkpointed(signed.groupBy("key").agg(F.min("doc_id").alias("id"), F.first("s").alias("s"),
                                                    F.first(F.size("s")).alias("n")))
    width = -F.log(F.lit(least))
    posted = firsts.select("id", "n", F.floor(F.log("n") / width).alias("band"), F.explode(F.slice(
        "s", 1, (F.col("n") - F.ceil(F.lit(least) * F.col("n") - 1e-9) + 1).cast("int"))).alias("chain"))
    reach = posted.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    a, b = reach.alias("a"), posted.alias("b")
    pairs = (a.join(b, (F.col("a.chain") == F.col("b.chain")) & (F.col("a.band") == F.col("b.band"))
                    & (F.col("a.id") != F.col("b.id"))
                    & (F.col("a.n") <= F.col("b.n")) & (F.col("a.n") >= least * F.col("b.n") - 1e-9))
             .select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")).distinct())
    sides = [firsts.select(F.col("id").alias(c), F.col("s").alias(f"{c}_s")) for c in ("src", "dst")]
    links = (pairs.join(sides[0], "src").join(sides[1], "dst")
             .filter(likeness(F.col("src_s"), F.col("dst_s"), least) >= least).select("src", "dst"))
    labels = connected_components(links)
    classes = firsts.join(labels, F.col("id") == F.col("node"), "left").select(
        "key", F.coalesce("component", "id").alias("class_id"))
    return signed.join(classes, "key").select("doc_id", "class_id")
