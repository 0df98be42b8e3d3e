"""How the sources of a language differ in their use of words.

Documents are tokenized with a byte table: ``bytes.translate`` lowers letters and blanks separators in one pass,
``bytes.split`` cuts the words, and a counter per document gives term counts. Tasks add these up per source and
term, so that only occurring combinations are shuffled. Frequencies are smoothed and compared in whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exemeta.llm.common import documents, ship, stored
from exemeta.llm.terms import word_lists, word_table

#: Added to a term's count in one number for each document that holds it.
DOCUMENT = 1 << 40

#: Terms a task holds before it passes them on.
MOST_TERMS = 1_500_000

#: Frequencies are parts of this number.
UNIT = 1_000_000_000

_TABLE = word_table(digits=False)


def _counted(batches):
    """Rows (lang, source, term, n, docs), added up per task as far as memory allows."""
    groups: defaultdict[tuple[str, str], dict[bytes, int]] = defaultdict(dict)

    def passed_on():
        for (lang, source), terms in groups.items():
            both = np.fromiter(terms.values(), np.int64, len(terms))
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang]).take(pa.array(np.zeros(len(both), np.int8))),
                "source": pa.array([source]).take(pa.array(np.zeros(len(both), np.int8))),
                "term": pa.array(list(terms), pa.binary()), "n": both % DOCUMENT, "docs": both // DOCUMENT})
        groups.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            terms = groups[lang, source]
            known, counts = terms.get, Counter()
            for words in word_lists(text, _TABLE):
                counts.update(words)
            for term, n in counts.items():
                terms[term] = known(term, 0) + n + DOCUMENT
        if sum(map(len, groups.values())) > MOST_TERMS:
            yield from passed_on()
    yield from passed_on()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed parts of ``UNIT``, from its count, all counts and the number of terms."""
    def whole(x: Column) -> Column:
        return x.cast("decimal(20,0)")
    return F.lit(1).cast("long") + F.call_function(
        "div", whole(F.lit(UNIT)) * whole(count + 5), whole(total + 5 * terms))


def _differences(batches):
    """Rows (lang, first, n, gaps): distances of source ``first`` to all sources over a batch's terms."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs.tolist()):
            rows = batch.column(1).filter(pa.array(langs == lang))
            shares = rows.flatten().to_numpy().reshape(len(rows), -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * shares.shape[1]), pa.array(np.arange(shares.shape[1], dtype=np.int32)),
                 pa.array([np.abs(shares - one[:, None]).sum(0) for one in shares.T], pa.list_(pa.int64()))],
                ["lang", "first", "gaps"])


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source differs from the rest of its language.

    A language's terms are those in at least ``min_docs`` of its documents. Every term has a share of each
    source and of the language, smoothed by 5 imagined occurrences. Part ``pair`` ranks all other sources
    of the language by the sum of the differences over all terms. Part ``term`` ranks the ``top`` terms that
    the source uses more than its language does. Ties go to the smaller item. Null text, lang and source
    count as empty, repeated rows count as often as they occur, and a source without terms takes part.
    """
    spark = docs.sparkSession
    ship(spark)
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")],
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    counted = rows.mapInArrow(_counted, "lang string, source string, term binary, n long, docs long")
    # Dealt out by term once: the sums per source and per language need no further shuffle.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = stored(by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= min_docs).select("lang", F.col("term").cast("string").alias("term"), "sources"), "terms")
    each = terms.select("lang", "term", F.explode("sources").alias("s")).select("lang", "term", "s.source", "s.n")

    sizes = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    totals = each.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(rows.select("lang", "source").distinct().join(sizes, "lang", "left").join(totals, ["lang", "source"], "left")
                    .select("lang", "source", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_terms", "total")]),
                    "source-totals")
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sort_array(
        F.collect_list(F.struct("source", "total"))).alias("groups"), F.first("n_terms").alias("n_terms"))

    # A term's share of every source of its language, in the order of their names.
    counts = F.map_from_entries("sources")
    shares = terms.join(langs, "lang").select("lang", F.transform("groups", lambda g: _share(
        F.coalesce(F.try_element_at(counts, g["source"]), F.lit(0).cast("long")), g["total"], F.col("n_terms"))).alias("shares"))
    gaps = (shares.mapInArrow(_differences, "lang string, first int, gaps array<long>")
            .select("lang", "first", F.posexplode("gaps").alias("second", "gap"))
            .groupBy("lang", "first", "second").agg(F.sum("gap").alias("gap")))
    numbered = groups.select("lang", "source", (F.row_number().over(
        Window.partitionBy("lang").orderBy("source")) - 1).alias("number"))
    first, second = numbered.alias("a"), numbered.alias("b")
    pairs = (first.join(second, "lang").where("a.number != b.number")
             .join(gaps, (F.col("a.lang") == gaps["lang"]) & (F.col("a.number") == F.col("first"))
                   & (F.col("b.number") == F.col("second")), "left")
             .select(F.col("a.lang").alias("lang"), F.col("a.source").alias("source"), F.lit("pair").alias("part"),
                     F.col("b.source").alias("item"), F.coalesce("gap", F.lit(0).cast("long")).alias("value")))

    of_lang = F.aggregate("sources", F.lit(0).cast("long"), lambda n, s: n + s["n"])
    used = (terms.select("lang", "term", of_lang.alias("lang_n"), F.explode("sources").alias("s"))
            .join(groups.withColumnRenamed("source", "name"), (F.col("s.source") == F.col("name")) & (terms["lang"] == groups["lang"]))
            .select(terms["lang"], "term", "lang_n", F.col("s.n").alias("n"), F.col("name").alias("source"), "total", "n_terms")
            .join(langs.select("lang", "lang_total"), "lang"))
    excess = _share(F.col("n"), F.col("total"), F.col("n_terms")) - _share(
        F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    leading = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                          excess.alias("value")).where("value > 0")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        leading.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of every language of the documents."""
    return source_divergence(documents(spark, folder))
