"""Quality rules whose cutoffs are proven on labelled documents.

A document fails the base rule when it has too few words or repeats most of
them. Beyond that, each rule compares one figure of the text with a cutoff
chosen per stratum (by default the language). A cutoff is only eligible when
the labelled good documents show that it wrongly rejects few of them: the
exact binomial probability of seeing so few rejections, if the true rate were
at the limit, must stay below the error level divided by the number of rules
and strata. Cutoffs of one rule are tested from lax to strict, where rejections
only grow, so the rule needs no further correction for its own cutoffs. The
limit is shared by all rules: together they wrongly reject at most ``max_risk``
of a stratum's good documents, with probability ``1 - error`` for all strata at
once. A stratum without enough labels to prove anything gets no cutoffs and
keeps all that the base rule keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from rentscope.llm.words import BLANK, BLANKS, word_array
from rentscope.session import written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL = "[#*$%&|<>]"
WINDOW = 3

# Cutoffs of each rule from lax to strict; a document is rejected above the cutoff.
CUTOFFS = {
    "symbols_per_word": [1.0, 0.5, 0.2, 0.1, 0.05, 0.02, 0.01],
    "long_words": [12.0, 10.0, 9.0, 8.0, 7.5, 7.0, 6.5],
    "short_words": [-2.0, -2.5, -3.0, -3.5, -4.0, -4.25],
    "repeated_lines": [0.9, 0.75, 0.6, 0.5, 0.4, 0.3],
    "repeated_words": [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15],
    "capitals": [0.9, 0.7, 0.5, 0.3, 0.2, 0.1],
}


def repeated_words(words: str, hashes: str, ranked: str) -> tuple[Column, Column, Column]:
    """Columns that count the words in windows occurring at least twice in a text.

    They are to be computed one after the other: the window hashes, these sorted with their
    places (only for texts with a repeated window), and the number of words covered.
    """
    window_hashes = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    sorted_places = F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    repeated = F.filter(ranked, lambda x, i: F.coalesce(x["h"] == F.get(ranked, i - 1)["h"], F.lit(False))
                        | F.coalesce(x["h"] == F.get(ranked, i + 1)["h"], F.lit(False)))
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(
        F.array_sort(F.transform(repeated, lambda x: x["i"])), start,
        lambda acc, i: F.struct((acc["covered"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("covered"),
                                i.alias("last")),
        lambda acc: acc["covered"])
    return window_hashes, sorted_places, F.coalesce(covered, F.lit(0).cast("long"))


def text_figures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one struct column ``figures`` of counts over each whole text.

    A NULL or empty text has zero in every count. Window hashes have 64 bits, so a chance
    match within one text is out of practical reach. Each helper column is used more than
    once by the next step, which makes Spark compute it once and keep it.
    """
    hashes, ranked, covered = repeated_words("_words", "_hashes", "_ranked")
    lines = F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    worked = (docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
              .withColumn("_words", word_array(F.col("_text"))).withColumn("_lines", lines)
              .withColumn("_hashes", hashes).withColumn("_ranked", ranked))

    def count(pattern: str) -> Column:
        return F.regexp_count("_text", F.lit(pattern)).cast("long")

    return worked.withColumn("figures", F.struct(
        F.size("_words").cast("long").alias("n_words"),
        (F.char_length("_text") - count(BLANK)).alias("word_chars"),
        count(SYMBOL).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        count("[A-Z]").alias("n_capitals"),
    )).drop("_text", "_words", "_lines", "_hashes", "_ranked")


def base_failed(figures: str = "figures") -> Column:
    """True for a text that is too short or mostly made of repeated word windows."""
    n = F.col(f"{figures}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{figures}.n_repeat_words") > MAX_REPEATED_PERCENT * n)


def rule_values(figures: str = "figures") -> dict[str, Column]:
    """The figure each rule compares with its cutoff (NULL for a text without words)."""
    def per(part: str, whole: str) -> Column:
        return F.try_divide(F.col(f"{figures}.{part}"), F.col(f"{figures}.{whole}"))

    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "long_words": per("word_chars", "n_words"),
        "short_words": -per("word_chars", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "capitals": per("n_capitals", "word_chars"),
    }


def binomial_at_most(k: Column, n: Column, rate: Column) -> Column:
    """Exact probability of at most ``k`` successes in ``n`` trials of the given rate."""
    start = F.struct((n * F.log1p(-rate)).alias("log_p"), F.exp(n * F.log1p(-rate)).alias("total"))

    def add(acc: Column, j: Column) -> Column:
        log_p = acc["log_p"] + F.log((n - j + 1) / j) + F.log(rate / (1 - rate))
        return F.struct(log_p.alias("log_p"), (acc["total"] + F.exp(log_p)).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda acc: acc["total"])


def select_cutoffs(labelled: DataFrame, stratum: str, good: str, max_risk: float = 0.05,
                   error: float = 0.05, good_cost: float = 10.0) -> DataFrame:
    """(stratum, cutoffs map<rule, value>) proven on labelled documents that pass the base rule.

    ``labelled`` has the struct ``figures``, the stratum and the label ``good`` (1 good, 0 bad).
    Among a rule's eligible cutoffs the one that rejects most bad documents wins, a wrongly
    rejected good one counting ``good_cost`` times; a rule that gains nothing is left out.
    """
    rules = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.array(*map(F.lit, CUTOFFS[rule])).alias("grid"),
                 sum((F.coalesce(value > c, F.lit(False)).cast("int") for c in CUTOFFS[rule]),
                     F.lit(0)).alias("passed"))
        for rule, value in rule_values().items()])
    counted = (labelled.where(~base_failed())
               .select(F.col(stratum).alias("stratum"), F.col(good).alias("good"), F.explode(rules).alias("x"))
               .groupBy("stratum", "x.rule", "x.grid", "x.passed")
               .agg(F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") == 0).alias("bad")))
    per_rule = (counted.groupBy("stratum", "rule", "grid")
                .agg(F.sum("good").alias("all_good"),
                     F.collect_list(F.struct("passed", "good", "bad")).alias("counts"))
                .withColumn("tests", F.count(F.lit(1)).over(W.partitionBy(F.lit(1)))))

    def rejected(kind: str, level: Column) -> Column:
        above = F.filter("counts", lambda c: c["passed"] > level)
        return F.aggregate(F.transform(above, lambda c: c[kind]), F.lit(0).cast("long"), lambda a, b: a + b)

    cut = per_rule.select("stratum", "rule", "all_good", "tests", "counts", F.posexplode("grid").alias("level", "cutoff"))
    cut = cut.withColumn("wrong", rejected("good", F.col("level"))).withColumn("right", rejected("bad", F.col("level")))
    share = F.lit(max_risk / len(CUTOFFS))
    # At or above the limit itself nothing can be proven, so the sum is only taken below it.
    proven = F.when(F.col("wrong") < F.col("all_good") * share,
                    binomial_at_most(F.col("wrong"), F.col("all_good"), share) <= error / F.col("tests"))
    gain = F.col("right") - good_cost * F.col("wrong")
    best = W.partitionBy("stratum", "rule").orderBy(F.desc("gain"), "level")
    return (cut.withColumn("gain", gain).where(proven & (F.col("gain") > 0))
            .withColumn("place", F.row_number().over(best)).where("place = 1")
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))


def judged(docs: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """``docs`` (with ``figures``) plus the struct ``verdict``: base_failed, failed_rules and kept."""
    chosen = cutoffs.select(F.struct(F.col("stratum").alias("s"), "cutoffs").alias("verdict"))
    joined = docs.join(chosen, F.col(stratum).eqNullSafe(F.col("verdict.s")), "left")
    failed = F.array_compact(F.array(*[F.when(value > F.try_element_at("verdict.cutoffs", F.lit(rule)), F.lit(rule))
                                       for rule, value in rule_values().items()]))
    joined = joined.withColumn("verdict", F.struct(base_failed().alias("base_failed"), failed.alias("failed_rules")))
    return joined.withColumn("verdict", F.struct(
        "verdict.base_failed", "verdict.failed_rules",
        (~F.col("verdict.base_failed") & (F.size("verdict.failed_rules") == 0)).alias("kept")))


def with_labels(figures: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled rows of ``figures`` (doc_id, stratum, figures); an id labelled twice counts as bad if one label is."""
    by_id = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("good"))
    return figures.join(by_id, "doc_id")


def document_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row per document: doc_id, figures, verdict. Each text is read once."""
    own = docs.select("doc_id", F.col(stratum).alias("stratum"), F.col("text").alias("text"))
    figures = written(text_figures(own).select("doc_id", "stratum", "figures"), "text-figures")
    cutoffs = written(select_cutoffs(with_labels(figures, labels), "stratum", "good"), "cutoffs")
    return judged(figures, cutoffs, "stratum").select("doc_id", "figures", "verdict")


def keep_good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that pass the base rule and the proven cutoffs.

    The figures are computed next to the texts, so no text is shuffled.
    """
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("doc_id"),
                      F.col(stratum).alias("stratum"), F.col("text").alias("text"))
    labelled = written(with_labels(text_figures(row.select("doc_id", "stratum", "text")).drop("text"), labels),
                       "labelled-figures")
    cutoffs = written(select_cutoffs(labelled, "stratum", "good"), "cutoffs")
    # The filter needs the row number, so Spark applies it after the figures instead of working
    # them out a second time inside it.
    figured = text_figures(row).withColumn("number", F.monotonically_increasing_id())
    return judged(figured, cutoffs, "stratum").where("verdict.kept AND number >= 0").select("row.*")
