"""License texts in documents, found by diagonal voting.

Every run of ``K`` words of a text is hashed and joined to the positions where
the templates have the same run.  Each hit votes for a diagonal: its place in the
text less its place in the template.  A passage copied from a template puts all its
votes on one diagonal; inserted or dropped words move the rest to a neighbouring one,
so neighbours are merged.  A merged span is accepted if it covers enough of the
template without being much longer.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 2
DRIFT = 2
COVERED = 0.75
STRETCH = 1.5
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short phrases that count wherever their words stand together: label, words.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
# Longer notices, found also where some words differ: label, words.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
)


def lower_ascii(text: Column) -> Column:
    """Lower case for A-Z; other letters may change, but never into ASCII."""
    # The Kelvin sign and the dotted capital I are the only others whose lower case has an ASCII letter.
    return F.lower(F.replace(F.replace(text, F.lit("K"), F.lit("ÿ")), F.lit("İ"), F.lit("ÿ")))


def _grams(words: Column) -> Column:
    """A hash for the run of ``K`` words at each place; the last ones are shorter."""
    return F.transform(words, lambda _, i: F.xxhash64(*[F.get(words, i + j) for j in range(K)]))


def _templates(spark: SparkSession) -> DataFrame:
    """One row for each run of each template, and a row with hash 0 that every document meets once."""
    rows = [(label, words, True) for label, words in PHRASES] + [(label, words, False) for label, words in NOTICES]
    literals = F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(phrase).alias("phrase"),
                 F.split(F.lit(words), " ").alias("words"))
        for i, (label, words, phrase) in enumerate(rows)
    ])
    each = spark.range(1).select(F.inline(literals))
    runs = each.select("template", "label", "phrase", (F.size("words") - K + 1).alias("runs"), F.posexplode(_grams(F.col("words"))).alias("place", "gram"))
    marker = spark.range(1).select(
        F.lit(-1).alias("template"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("phrase"),
        F.lit(1).alias("runs"), F.lit(0).alias("place"), F.lit(0).cast("long").alias("gram"),
    )
    return runs.filter(F.col("place") < F.col("runs")).unionByName(marker)


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Phrases and license notices of every document.

    One row for each input row: ``doc_id, n_words``, the number of phrases ``n_base``
    and the first words of the first and last, their labels, all labels, and as
    ``score`` the largest covered share of any template.  A null text counts as
    empty: no words, no labels, score 0.
    """
    words = F.array_remove(F.split(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), NOT_WORD), "")
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), words.alias("words")
    )
    runs = texts.select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"),
        F.posexplode(F.concat(F.array(F.lit(0).cast("long")), _grams(F.col("words")))).alias("at", "gram"),
    )
    # The templates are a constant of this module, a few hundred rows.
    hits = runs.join(F.broadcast(_templates(documents.sparkSession)), "gram").filter("gram <> 0 or at = 0")
    voted = hits.groupBy("row", "template", (F.col("at") - 1 - F.col("place")).alias("diagonal")).agg(
        *[F.first(c).alias(c) for c in ("doc_id", "n_words", "label", "phrase", "runs")],
        F.count(F.lit(1)).alias("votes"), F.min("at").alias("from"), F.max("at").alias("to"),
    )
    by_diagonal = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > DRIFT, F.lit(False)).cast("int")
    merged = (
        voted.withColumn("apart", apart)
        .withColumn("span", F.sum("apart").over(by_diagonal))
        .withColumn("whole", F.col("phrase") & (F.col("votes") == F.col("runs")))
        .groupBy("row", "template", "span")
        .agg(
            *[F.first(c).alias(c) for c in ("doc_id", "n_words", "label", "phrase", "runs")],
            F.least(F.sum("votes") / F.first("runs"), F.lit(1.0)).alias("covered"),
            (F.max("to") - F.min("from") + 1).alias("length"),
            F.sum(F.col("whole").cast("long")).alias("places"),
            F.min(F.when(F.col("whole"), F.col("diagonal"))).alias("first"),
            F.max(F.when(F.col("whole"), F.col("diagonal"))).alias("last"),
        )
    )
    notice = ~F.col("phrase") & (F.col("template") >= 0)
    verified = notice & (F.col("covered") >= COVERED) & (F.col("length") <= F.col("runs") * STRETCH)
    base = F.when(F.col("places") > 0, F.col("label"))
    listed = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return merged.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.sum("places").alias("n_base"),
        F.min("first").cast("long").alias("first_word"),
        F.max("last").cast("long").alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.coalesce(base, F.when(verified, F.col("label")))).alias("labels"),
        F.max(F.when(F.col("template") >= 0, F.col("covered")).otherwise(0.0)).alias("score"),
    ).drop("row")


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document in the corpus."""
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
