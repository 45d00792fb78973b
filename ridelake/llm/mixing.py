"""Mixes documents to target weights of source, language and topic.

The table is summed up to cells, one for each combination of the three.
Iterative proportional fitting then rakes the cells' token weights: one
marginal after the other is scaled to its targets until all of them hold.  A
cell's weight over its tokens tells how often its documents are drawn: below one
it is a probability, and documents of scarce groups may be drawn several times.  All steps are DataFrame expressions; only cells are ever raked, so a
source with a third of all documents costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.session import checkpointed, run_dir
from ridelake.sources.tables import table_path

MARGINALS = ("source", "lang", "topic")
# Shares follow token counts to this power: below 1, small groups gain.
FLATTENING = 0.8
TOKENS_KEPT = 0.8
TOLERANCE = 0.002
NONE = "(none)"


def text_topic(text: Column) -> Column:
    """A rough topic from the form of a text."""
    return (F.when(text.rlike(r"(?i)\b(licen[cs]e|copyright|warranty)\b"), "notice")
            .when(text.contains(" | "), "table")
            .when(text.rlike(r"[\w.+-]@[\w-]++\.\w|https?://"), "contact").otherwise("prose"))


def flattened_targets(cells: DataFrame, marginal: str, power: float) -> DataFrame:
    """Target share of each value of a marginal, from its tokens to a power."""
    tokens = cells.groupBy(marginal).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("t"))
    total = tokens.agg(F.sum("t").alias("all_t"))
    return tokens.join(F.broadcast(total)).select(marginal, F.try_divide("t", "all_t").alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], kept: float = TOKENS_KEPT) -> DataFrame:
    """Weights of cells whose sums over each marginal follow ``targets``.

    ``cells`` has ``tokens`` and the marginals' columns; each target has its
    marginal's column and ``share``.  The weights add up to ``kept`` of all
    tokens; a scarce cell may weigh more than its tokens.  Fitting ends when every
    marginal is within ``TOLERANCE`` of its targets (as a share of all), or when
    a round no longer helps: then the cells hold no mixture that meets them all.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    state = cells.withColumn("weight", F.col("tokens") * kept)
    for name, target in targets.items():
        state = state.join(target.withColumnRenamed("share", f"{name}_share"), name, "left")
    state = checkpointed(state)
    off_before = None
    while total:
        for _ in range(2):
            for name in targets:
                held = F.sum("weight").over(Window.partitionBy(name))
                wanted = F.coalesce(f"{name}_share", F.lit(0.0)) * total * kept
                state = state.withColumn("weight", F.coalesce(
                    F.col("weight") * F.try_divide(wanted, held), F.lit(0.0)))
        state = checkpointed(state.withColumns({
            f"{name}_held": F.sum("weight").over(Window.partitionBy(name)) for name in targets}))
        off = state.agg(F.max(F.greatest(*[F.lit(0.0)] + [F.abs(
            F.col(f"{name}_held") / (total * kept) - F.coalesce(f"{name}_share", F.lit(0.0)))
            for name in targets]))).first()[0]
        if off < TOLERANCE or (off_before is not None and off > 0.99 * off_before):
            break
        off_before = off
    return state.select(*targets, "tokens", "weight")


def draw_documents(docs: DataFrame, kept: float = TOKENS_KEPT, power: float = FLATTENING,
                   seed: int = 11) -> DataFrame:
    """Every document with its topic, tokens, and how often it is drawn.

    Returns the columns of ``docs`` in a struct ``document``, beside source,
    lang, topic, tokens (words), rate and draws.  A document is drawn as often as
    the whole part of its rate says, and once more with its fraction as
    probability.  The draw depends on doc_id, text and ``seed`` alone.  A missing source or language is a group
    of its own; documents without words are drawn once.  An empty table
    gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        F.struct("*").alias("document"), F.coalesce("source", F.lit(NONE)).alias("source"),
        F.coalesce("lang", F.lit(NONE)).alias("lang"), text_topic(text).alias("topic"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"))
    path = run_dir(docs.sparkSession, "mixing")
    sized.groupBy(*MARGINALS).agg(F.sum("tokens").alias("tokens")).write.parquet(f"{path}/cells")
    cells = docs.sparkSession.read.parquet(f"{path}/cells")
    raked = rake(cells, {name: flattened_targets(cells, name, power) for name in MARGINALS}, kept)
    (raked.select(*MARGINALS, F.coalesce(F.try_divide("weight", "tokens"), F.lit(1.0)).alias("rate"))
     .write.parquet(f"{path}/rates"))
    # Read from files, so that Spark knows the size and picks the join by it.
    rates = docs.sparkSession.read.parquet(f"{path}/rates")
    chance = F.pmod(F.xxhash64("document.doc_id", "document.text", F.lit(seed)),
                    F.lit(1 << 52)) / float(1 << 52)
    draws = F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")
    return (sized.join(rates, list(MARGINALS))
            .withColumn("draws", F.when(F.col("tokens") == 0, 1).otherwise(draws).cast("int")))


def document_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Sampling rates and the draw of all documents."""
    drawn = draw_documents(spark.read.parquet(table_path(base, "documents")))
    return drawn.select("document.doc_id", *MARGINALS, "tokens", "rate", "draws")
