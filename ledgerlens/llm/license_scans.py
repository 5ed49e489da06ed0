"""License mentions and notices in texts, found by diagonal voting.

Every pair of neighbouring words in a text is joined by its hash to the places in
license wordings that hold the same pair. The place in the text minus the place in the
wording is the pair's diagonal: an unaltered wording puts all of its pairs on one
diagonal. Words added or left out move the rest to a diagonal nearby, so neighbouring
diagonals are merged before the span is verified: enough of the wording's pairs must
follow each other in order.

A wording of more than three words needs three equal words in a row for a vote, which
keeps everyday pairs such as "of the" from voting. All votes come from one pass
over the texts; only votes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import read_table, table_path

#: Phrases whose every place counts, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further wordings: names of licenses, and sentences of their notices.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
}
#: Diagonals this far apart belong to one span, and so much of a wording must be there.
NEIGHBOURS, ENOUGH = 3, 0.8
#: A word that no text holds. It ends every text, and the wordings have it too, so that each text has at least one row.
END = "."


def lower_words(text: Column) -> Column:
    """Words of letters and digits, A-Z in lower case; characters outside ASCII belong to words. None for null."""
    # Lower case would turn these two characters into ASCII letters.
    kept = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.regexp_extract_all(F.lower(kept), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def wording_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """A row per pair of neighbouring words in the wordings (text of two or more words), and one for the end mark."""
    rows = [(-1, "", False, 0, 0, END, None, None)]
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        words = text.split()
        pairs = len(words) - (1 if len(words) < 4 else 2)
        rows += [(number, label, number < len(phrases), pairs, k, words[k], words[k + 1], words[k + 2] if len(words) > 3 else None) for k in range(pairs)]
    return spark.createDataFrame(rows, "wording int, label string, is_phrase boolean, pairs int, place int, t1 string, t2 string, t3 string")


def votes(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Per text and place of a wording with the same words: where they stand, and the diagonal."""
    words = F.concat(lower_words(F.col("text")), F.array(F.lit(END)))
    rows = docs.select("doc_id", F.xxhash64("text").alias("digest"), words.alias("words")).withColumn("n", F.size("words"))
    near = F.arrays_zip(F.col("words").alias("w1"), F.slice("words", F.lit(2), F.col("n")).alias("w2"), F.slice("words", F.lit(3), F.col("n")).alias("w3"))
    pairs = rows.select("doc_id", "digest", F.posexplode(near).alias("at", "near")).select("doc_id", "digest", "at", "near.*")
    same = (F.xxhash64("w1", "w2") == F.xxhash64("t1", "t2")) & (F.col("w1") == F.col("t1")) & F.col("w2").eqNullSafe(F.col("t2")) & (F.col("t3").isNull() | (F.col("w3") == F.col("t3")))
    return pairs.join(F.broadcast(places), same).select("doc_id", "digest", "wording", "label", "is_phrase", "pairs", "at", "place", (F.col("at") - F.col("place")).alias("diagonal"))


def license_scans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licenses that each text names or quotes.

    Returns doc_id, n_words, places (the word numbers where a phrase stands whole,
    ascending, one for each phrase that begins there), phrase_labels, labels (of
    phrases and notices together; both sorted and distinct) and score, the largest
    share of any wording that the text holds in order, from 0 to 1. A wording has two
    words or more. Null and empty texts hold nothing and score 0. Rows equal in
    doc_id and text give one row; an empty table gives none; other columns are ignored.
    """
    key = ["doc_id", "digest"]
    found = votes(docs, wording_places(docs.sparkSession, phrases, notices))
    about = ["wording", "label", "is_phrase", "pairs"]
    lines = found.groupBy(*key, *about, "diagonal").agg(F.collect_set(F.struct("at", "place")).alias("votes"))
    within = Window.partitionBy(*key, "wording").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(within) > NEIGHBOURS, F.lit(True))
    spans = lines.withColumn("span", F.sum(apart.cast("int")).over(within))
    whole = F.when(F.col("is_phrase") & (F.size("votes") == F.col("pairs")), F.col("diagonal"))
    spans = spans.groupBy(*key, *about, "span").agg(
        F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"), F.collect_list(whole).alias("places"), F.max("diagonal").alias("diagonal")
    )
    # Pairs of the wording that follow each other in the text.
    in_order = F.expr("aggregate(votes, struct(-1 AS last, 0 AS n), (s, v) -> if(v.place > s.last, struct(v.place AS last, s.n + 1 AS n), s), s -> s.n)")
    share = F.when(F.col("wording") >= 0, in_order / F.col("pairs")).otherwise(0.0)
    spans = spans.withColumn("share", share)
    labels = lambda held: F.sort_array(F.collect_set(F.when(held, F.col("label"))))
    return spans.groupBy(*key).agg(
        F.max(F.when(F.col("wording") < 0, F.col("diagonal"))).cast("long").alias("n_words"),
        F.sort_array(F.flatten(F.collect_list("places"))).alias("places"),
        labels(F.size("places") > 0).alias("phrase_labels"),
        labels((F.col("wording") >= 0) & (F.col("share") >= ENOUGH)).alias("labels"),
        F.max("share").alias("score"),
    ).drop("digest")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the number of places that name one of the common licenses."""
    found = license_scans(read_table(spark, table_path(data_dir, "documents"), ["doc_id", "text"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
