"""Quality rules whose cutoffs are chosen for a guaranteed limit on lost good documents.

Every measure is a Spark SQL expression, so texts are read once and never leave the JVM. A rule
rejects a document when its measure exceeds a cutoff. For each stratum (language) the cutoffs of all
rules are tightened step by step, as long as labelled good documents prove, by an exact binomial test,
that all rules together reject at most ``risk`` of good documents. A fifth of the labels decides the
order of the steps and the others test them, so the steps of a stratum need no correction for their
number. Strata share the error ``delta`` evenly (Bonferroni), so with probability ``1 - delta`` every
stratum keeps the promise. Strata with too few labels for a proof are pooled and keep it together.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exemeta.llm.common import SPACES, documents, stored

#: Measure and candidate cutoffs of each rule, from strict to lenient.
RULES = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0],
    "duplicate_line_share": [0.05, 0.1, 0.2, 0.3, 0.5, 0.7],
    "repeated_word_share": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4],
    "mean_word_length": [8.0, 10.0, 12.0, 15.0, 20.0, 40.0],
}

#: One in so many labelled good documents decides the order in which cutoffs are tightened.
PILOT = 5


def _let(value: Column, body) -> Column:
    """``body`` over ``value`` computed once; a plain column could be inlined into a loop."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside any 3-word window that occurs twice or more, the first occurrence included."""
    def covered(starts: Column) -> Column:
        """Length of the union of the 3-word windows at these sorted starts."""
        return F.aggregate(
            F.sequence(F.lit(0), F.size(starts) - 1), F.lit(0).cast("long"),
            lambda total, k: total + F.when(k == F.size(starts) - 1, 3).otherwise(
                F.least(F.lit(3), F.get(starts, k + 1) - F.get(starts, k))))

    def starts(ordered: Column) -> Column:
        """Starts of the windows equal to a neighbour in hash order."""
        def equal(k, other):
            return F.coalesce(F.get(ordered, k)["h"] == F.get(ordered, other)["h"], F.lit(False))
        places = F.sequence(F.lit(0), F.size(ordered) - 1)
        found = F.filter(places, lambda k: equal(k, k - 1) | equal(k, k + 1))
        return F.sort_array(F.transform(found, lambda k: F.get(ordered, k)["i"]))

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    repeats = _let(hashes, lambda hs: F.when(
        F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0).cast("long")).otherwise(
        _let(_let(F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), starts),
             covered)))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(repeats)


def measures(text: Column) -> Column:
    """Struct of counts over a whole text; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (words in 3-word windows found at least twice).
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(words, lambda w: _let(lines, lambda ls: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size(ls).cast("long").alias("n_lines"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"))))


def _ratios(m: str) -> dict[str, Column]:
    """The rules' measures from the counts in struct column ``m``; 0 for a text without words."""
    def share(top: str, bottom: str) -> Column:
        return F.when(F.col(f"{m}.{bottom}") > 0, F.col(f"{m}.{top}") / F.col(f"{m}.{bottom}")).otherwise(0.0)
    return {
        "symbols_per_word": share("n_symbols", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "mean_word_length": share("word_chars", "n_words"),
    }


def base_failed(m: str) -> Column:
    """Too short (under 50 words), or more than half of the words repeat."""
    return (F.col(f"{m}.n_words") < 50) | (100 * F.col(f"{m}.n_repeat_words") > 50 * F.col(f"{m}.n_words"))


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """``P(X <= k)`` for X binomial with ``n`` trials, summed exactly term by term in logarithms."""
    first = F.struct((n * F.log1p(F.lit(-rate))).alias("log_term"), F.lit(0.0).alias("total"))

    def add(state, j):
        return F.struct(
            (state["log_term"] + F.log((n - j) / (j + 1.0)) + F.log(F.lit(rate / (1 - rate)))).alias("log_term"),
            (state["total"] + F.exp(state["log_term"])).alias("total"))
    # With every trial a rejection the next term is empty; k <= n * rate keeps j below n.
    return F.when(k > n * rate, 1.0).otherwise(
        F.aggregate(F.sequence(F.lit(0).cast("long"), k), first, add, lambda s: s["total"]))


def pools(sizes: dict[str, int], risk: float, delta: float) -> list[list[str]]:
    """Strata in groups that can each prove a cutoff, from ``sizes``, their numbers of labels.

    As many as possible stand alone. Those with too few labels, or none, share the last group, which
    takes in the next larger strata until its labels suffice.
    """
    ordered = sorted(sizes, key=lambda s: (-sizes[s], s))
    rest = 0
    for alone in range(len(ordered), 0, -1):
        shared = ordered[alone:]
        most = delta / (alone + bool(shared))
        if (1 - risk) ** sizes[ordered[alone - 1]] <= most and (not shared or (1 - risk) ** rest <= most):
            return [[s] for s in ordered[:alone]] + ([shared] if shared else [])
        rest += sizes[ordered[alone - 1]]
    return [ordered] if ordered else []


def _tightened(pilot: Counter, tested: Counter):
    """Ever stricter cutoffs of all rules, each with the number of ``tested`` documents they reject.

    Both counters are keyed by how many cutoffs of each rule a document exceeds. Cutoffs that reject the
    fewest ``pilot`` documents come first, so a rule unfit for a language holds up no other.
    """
    rules = list(RULES.values())
    steps = sorted((sum(n for over, n in pilot.items() if over[r] > i), len(cuts) - i, r, i)
                   for r, cuts in enumerate(rules) for i in range(len(cuts)))
    at = [len(cuts) for cuts in rules]
    for *_, r, i in steps:
        at[r] = i
        lost = sum(n for over, n in tested.items() if any(o > a for o, a in zip(over, at, strict=True)))
        yield lost, [cuts[a] if a < len(cuts) else None for cuts, a in zip(rules, at, strict=True)]


def choose_cutoffs(measured: DataFrame, strata: DataFrame, risk: float = 0.02, delta: float = 0.05) -> DataFrame:
    """One row per stratum with the chosen cutoff of every rule, null where none is proven.

    ``measured`` has ``id``, ``stratum``, the counts ``m`` and ``good``, the label; ``strata`` lists every
    stratum to decide on. Only good documents that pass the base rules take part. They are counted by
    the cutoffs they exceed, so what the driver reads doesn't grow with the documents.
    """
    ratios = _ratios("m")
    over = [sum((ratios[rule] > cut).cast("int") for cut in cuts).alias(rule) for rule, cuts in RULES.items()]
    pilot = (F.pmod(F.xxhash64("id"), F.lit(PILOT)) == 0).alias("pilot")
    good = measured.where(F.col("good") & ~base_failed("m")).select("stratum", pilot, *over)
    counts = {row["stratum"]: (Counter(), Counter()) for row in strata.select("stratum").distinct().collect()}
    for stratum, is_pilot, *exceeded, n in good.groupBy(*good.columns).count().collect():
        counts[stratum][is_pilot][tuple(exceeded)] += n
    groups = pools({s: tested.total() for s, (tested, _) in counts.items()}, risk, delta)
    steps = []
    for group in groups:
        tested, pilots = (sum((counts[s][k] for s in group), Counter()) for k in (0, 1))
        steps += [(group, step, tested.total(), lost, cuts)
                  for step, (lost, cuts) in enumerate(_tightened(pilots, tested))]
    tests = measured.sparkSession.createDataFrame(
        steps, "strata array<string>, step int, n long, lost long, cuts array<double>")
    # Losses only grow from step to step, so the steps that pass end at the first that fails.
    passed = binomial_tail(F.col("lost"), F.col("n"), risk) <= delta / max(len(groups), 1)
    chosen = tests.groupBy("strata").agg(F.max_by("cuts", F.when(passed, F.col("step"))).alias("cuts"))
    return chosen.select(F.explode("strata").alias("stratum"),
                         *[F.col("cuts")[r].alias(f"max_{rule}") for r, rule in enumerate(RULES)])


def _judge(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``; the cutoffs hold one short row per stratum."""
    ratios = _ratios("m")
    # Null cutoffs reject nothing.
    failed = [F.coalesce(ratios[rule] > F.col(f"max_{rule}"), F.lit(False)) for rule in RULES]
    rejected = failed[0] | failed[1] | failed[2] | failed[3]
    joined = rows.join(cutoffs, "stratum", "left")
    return joined.withColumn("base_failed", base_failed("m")).withColumn("kept", ~F.col("base_failed") & ~rejected)


def judge_quality(docs: DataFrame, labels: DataFrame, risk: float = 0.02, delta: float = 0.05,
                  id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """``(id, m, base_failed, kept)`` per row of ``docs``; ``labels`` has doc_id and quality (1 good).

    Null and blank texts have no words and fail the base rules. A null stratum is a stratum of its
    own. Repeated rows are judged alike and stay. Without labels only the base rules reject.
    """
    rows = stored(_measured(docs, id_col, text_col, stratum_col), "quality")
    return _judge(rows, _cutoffs_from(rows, labels, risk, delta)).select("id", "m", "base_failed", "kept")


def _measured(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col), F.lit("")).alias("stratum"),
                       measures(F.col(text_col)).alias("m"))


def _cutoffs_from(rows: DataFrame, labels: DataFrame, risk: float, delta: float) -> DataFrame:
    known = labels.where("quality is not null").groupBy(F.col("doc_id").alias("id")).agg(
        (F.min("quality") == 1).alias("good"))
    return stored(choose_cutoffs(rows.join(known, "id"), rows.select("stratum"), risk, delta), "cutoffs")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    found = judge_quality(documents(spark, folder), labels)
    return found.select(F.col("id").alias("doc_id"), "m.n_words", "m.word_chars", "m.n_symbols",
                        "m.n_dup_lines", "m.n_repeat_words", "base_failed", "kept")


def keep_good_documents(docs: DataFrame, labels: DataFrame, risk: float = 0.02, delta: float = 0.05) -> DataFrame:
    """``docs`` without the rejected documents.

    Texts are measured twice, once for the cutoffs and once for the verdict, so that they need no
    shuffle.
    """
    cutoffs = _cutoffs_from(_measured(docs, "doc_id", "text", "lang"), labels, risk, delta)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("lang", F.lit("")).alias("stratum"),
                       measures(F.col("text")).alias("m"), F.monotonically_increasing_id().alias("place"))
    # Spark moves no filter below a row number. Without it, the filter would measure every text again, thrice.
    return _judge(rows, cutoffs).where("kept AND place >= 0").select("row.*")
