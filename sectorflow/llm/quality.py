"""Quality rules whose cutoffs are certified on labelled documents.

Each rule compares one share of a text with a cutoff. In a stratum (a language)
the cutoffs come from the largest shares among its labelled good documents.
However the shares are distributed, cutoffs with ``k`` such documents at or over
them in all reject more than a share ``p`` of good documents no more often than
``k - 1`` or fewer of the labelled ones fall under a probability ``p`` (Tukey's
tolerance regions). So the rules share one number of documents, which follows
from the number of labels alone, and the bound holds for all of them together
and for any choice of cutoff. Only the strata split the error probability.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.llm.expressions import let, named, words
from sectorflow.llm.storage import written
from sectorflow.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Good documents of a stratum that all rules together may reject, and the probability that a cutoff breaks this.
FALSE_REJECTION = 0.02
ERROR = 0.05
CUTOFFS = [round(0.02 * k, 2) for k in range(1, 50)]
SHARES = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "long_words": "1 - least(1, 6 * n_words / word_chars)",
}
# All shares in one, for strata whose labels allow a single cutoff. Usual limits of prose, one symbol to ten words (0.02 of the
# characters), 0.3 repeated lines, 0.2 repeated words and ten letters a word (0.4), all stand at 0.3 here.
TOGETHER = {"together": "greatest({}, {}, {}, {})".format(*(f"{w} * ({x})" for w, x in zip((15, 1, 1.5, 0.75), SHARES.values())))}
RULES = TOGETHER | SHARES
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_window_words(hashes: Column) -> Column:
    """Words that lie in a three-word window found twice or more, given the words' hashes."""
    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), lambda h, i: F.struct(
        F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i")))

    def again(ordered: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])

    starts = let(F.sort_array(windows), again)
    return let(starts, lambda s: F.size(F.array_distinct(F.concat(s, F.transform(s, lambda i: i + 1), F.transform(s, lambda i: i + 2)))))


def measured(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use and ``base_failed``; a null or empty text counts as one without words.

    Columns that have these names already are replaced.
    """
    docs = docs.drop(*MEASURES, "base_failed")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))

    def counts(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("bigint").alias("n_words"),
            F.length(F.array_join(found, "")).cast("bigint").alias("word_chars"),
            let(F.transform(found, lambda w: F.xxhash64(w)), repeated_window_words).cast("bigint").alias("n_repeat_words"))

    line_counts = let(lines, lambda x: F.struct(
        F.size(x).cast("bigint").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")))
    found = docs.withColumns({
        "__words": let(words(F.col("text")), counts), "__lines": line_counts,
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("bigint")})
    found = found.withColumns({c: F.col(f"__{s}.{c}") for s, c in (
        ("words", "n_words"), ("words", "word_chars"), ("words", "n_repeat_words"), ("lines", "n_lines"), ("lines", "n_dup_lines"))})
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).select(*named(docs), *MEASURES, "base_failed")


def _log_at_most(hits: Column, rows: Column, share: float) -> Column:
    """Logarithm of the probability of at most ``hits`` in ``rows`` draws of probability ``share``."""
    first = rows * F.lit(math.log1p(-share))

    def add(state: Column, j: Column) -> Column:
        term = state["term"] + F.log((rows - j + 1) / j) + F.lit(math.log(share / (1 - share)))
        top = F.greatest(term, state["total"])
        return F.named_struct(F.lit("term"), term, F.lit("total"), top + F.log1p(F.exp(-F.abs(term - state["total"]))))

    steps = F.when(hits > 0, F.sequence(F.lit(1).cast("bigint"), hits)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.named_struct(F.lit("term"), first, F.lit("total"), first), add, lambda s: s["total"])


def _documents_over(rows: Column, error: Column) -> Column:
    """The most labelled documents at or over all cutoffs together for which the bound holds."""
    def add(found: Column, step: Column) -> Column:
        more = found + step
        # The probability grows with the number, so its bits are found from the highest down.
        holds = F.when(more <= rows * FALSE_REJECTION, _log_at_most(more - 1, rows, FALSE_REJECTION) <= F.log(error)).otherwise(False)
        return F.when(holds, more).otherwise(found)

    return F.aggregate(F.array(*(F.lit(1 << k).cast("bigint") for k in range(40, -1, -1))), F.lit(0).cast("bigint"), add)


def certified_cutoffs(measured_docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per stratum the strictest certified cutoff of each rule, as a map; rules without one are left out."""
    good = labels.where("quality = 1").select(F.col("doc_id").alias("__id")).distinct()
    good = measured_docs.where("not base_failed").join(good, F.col("doc_id") == F.col("__id"), "left_semi")
    # A value's step is the number of cutoffs below it: all of these cutoffs reject the document.
    shares = F.posexplode(F.array(*(F.expr(x).cast("double") for x in RULES.values())))
    steps = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: c < F.col("share")))
    counts = good.select(F.col(stratum).alias("stratum"), shares.alias("rule", "share")).groupBy("stratum", "rule", steps.alias("step")).count()
    # At most one row for each stratum, rule and cutoff from here on.
    rejected = counts.select("stratum", "rule", "count", "step", F.posexplode(F.array(*map(F.lit, CUTOFFS))).alias("at", "cutoff")).groupBy(
        "stratum", "rule", "cutoff").agg(F.sum("count").alias("n"), F.sum(F.when(F.col("step") > F.col("at"), F.col("count")).otherwise(0)).alias("hits"))
    strata = rejected.groupBy("stratum").agg(F.max("n").alias("n"), F.collect_list(F.struct("rule", "cutoff", "hits")).alias("tried"))
    # Strata with too few labels for any cutoff take no part of the error probability.
    every = Window.partitionBy(F.lit(1))
    strata = strata.withColumn("place", F.row_number().over(every.orderBy(F.desc("n"), "stratum")))
    enough = F.col("n") * math.log1p(-FALSE_REJECTION) <= F.log(F.lit(ERROR) / F.col("place"))
    strata = strata.withColumn("tested", F.max(F.when(enough, F.col("place"))).over(every)).where("place <= tested")
    over = strata.select("stratum", _documents_over(F.col("n"), F.lit(ERROR) / F.col("tested")).alias("over"), F.inline("tried"))
    # The rules take turns, so each has its part of the documents. The one at the cutoff itself counts too.
    part = F.floor((F.col("over") + len(RULES) - 1 - F.col("rule")) / len(RULES))
    best = over.where(F.col("hits") < part).groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
    name = F.get(F.array(*map(F.lit, RULES)), F.col("rule"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct(name, "cutoff"))).alias("cutoffs"))


def judged(measured_docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``kept``: false if a base rule fails or a share is over its certified cutoff.

    A stratum without certified cutoffs, such as one with few labels, loses no
    document beyond the base rules. A column ``kept`` that is there already is
    replaced.
    """
    measured_docs = measured_docs.drop("kept")
    over = F.lit(False)
    for rule, share in RULES.items():
        over = over | F.coalesce(F.expr(share) > F.col("__cutoffs")[rule], F.lit(False))
    cutoffs = cutoffs.select(F.col("stratum").alias("__stratum"), F.col("cutoffs").alias("__cutoffs"))
    joined = measured_docs.join(cutoffs, F.col(stratum).eqNullSafe(F.col("__stratum")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.when(F.col("base_failed"), False).otherwise(over)).select(*named(measured_docs), "kept")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "lang", "text")
    found = written(measured(docs).drop("text"), "measures")
    return judged(found, certified_cutoffs(found, read_table(spark, tables, "labels"))).drop("lang")
