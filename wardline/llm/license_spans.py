"""Find license notices in texts, also slightly changed ones, by diagonal voting.

Every run of three words of a text is hashed and joined to the places where the
known notices have the same run. A copied notice yields many hits whose distance,
place in the text minus place in the notice, is equal: they lie on one diagonal.
Added or missing words move it a little, so neighbouring diagonals are merged.
What remains is verified: a phrase must stand in the text word by word; of a longer
notice most words must be there in order, and those that tell its version all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = 3
#: A text's words are scanned in parts of so many, or more if notices are long.
PART = 256
PARTING = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Notice:
    """A license text of three words or more in lower case; a ``phrase`` must be found word by word.

    Of other notices, ``needed`` is a part that must be found so, because it tells versions
    apart, and ``unwanted`` has words that make it another license's where they are added.
    """

    label: str
    text: str
    phrase: bool = False
    needed: str = ""
    unwanted: str = ""


#: Words that narrow what a Creative Commons license allows, as one word, several or initials.
NONCOMMERCIAL, NODERIVATIVES, SHAREALIKE = "noncommercial non nc", "noderivatives noderivs no nd", "sharealike share sa"


def _creative_commons(label: str, terms: str, unwanted: str) -> Notice:
    text = f"this work is licensed under a creative commons {terms} 4 0 international license"
    return Notice(label, text, needed=terms, unwanted=unwanted)


#: Short phrases, and the opening words of common license notices.
NOTICES = (
    Notice("mit", "under the mit license", phrase=True),
    Notice("apache-2", "apache license version 2", phrase=True),
    Notice("cc-by-nc", "cc by nc", phrase=True),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", needed="version 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    _creative_commons("cc-by", "attribution", f"{NONCOMMERCIAL} {NODERIVATIVES} {SHAREALIKE}"),
    _creative_commons("cc-by-sa", "attribution sharealike", f"{NONCOMMERCIAL} {NODERIVATIVES}"),
    _creative_commons("cc-by-nd", "attribution noderivatives", f"{NONCOMMERCIAL} {SHAREALIKE}"),
    _creative_commons("cc-by-nc", "attribution noncommercial", f"{NODERIVATIVES} {SHAREALIKE}"),
    _creative_commons("cc-by-nc-sa", "attribution noncommercial sharealike", NODERIVATIVES),
    _creative_commons("cc-by-nc-nd", "attribution noncommercial noderivatives", SHAREALIKE),
    Notice("gpl-3", "licensed under the gnu general public license version 3", needed="version 3", unwanted="lesser library affero"),
    Notice("lgpl-3", "licensed under the gnu lesser general public license version 3", needed="lesser general public license version 3"),
    Notice("agpl-3", "licensed under the gnu affero general public license version 3", needed="affero general public license version 3"),
    *[
        Notice(
            label,
            f"you can redistribute it and or modify it under the terms of the {name} public license as published by the free software foundation",
            needed=f"{name} public license", unwanted=unwanted,
        )
        for label, name, unwanted in (
            ("gpl", "gnu general", "lesser library affero"), ("lgpl", "gnu lesser general", ""), ("agpl", "gnu affero general", "")
        )
    ],
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", needed="2 0"),
)


def text_words(text_col: str) -> Column:
    """Runs of digits, letters and other non-ASCII characters, with A to Z in lower case."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    # lower() is quick but also changes other letters, so it serves only for ASCII texts.
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, PARTING), "")


def word_runs(words: str) -> Column:
    """The hash of each run of three words, in order."""
    starts = F.slice(F.col(words), F.lit(1), F.greatest(F.size(words) - (RUN - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(F.col(words), i + j) for j in range(1, RUN)]))


def _lettered(words: Column, notice_words: Column) -> Column:
    """A letter for each word: one for its first place in the notice, or another for all other words."""
    # Two bytes from here on are a letter each, enough for notices of 20,000 words.
    return F.array_join(F.transform(words, lambda w: F.decode(F.unhex(F.hex(F.array_position(notice_words, w) + 0x4E00)), "UTF-16BE")), "")


def _known(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """Each notice with its words: a few rows for any corpus."""
    rows = [(i, n.label, n.text.split(), n.phrase, n.needed.split(), n.unwanted.split()) for i, n in enumerate(notices)]
    return spark.createDataFrame(
        rows, "notice int, label string, notice_words array<string>, phrase boolean, needed array<string>, unwanted array<string>"
    )


def find_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: tuple[Notice, ...] = NOTICES,
    coverage: float = 0.8,
) -> DataFrame:
    """One row per input row: its id, ``n_words`` and ``spans``.

    Each span has ``first_word`` and ``last_word`` (counted from 0), ``label``,
    ``phrase`` and ``covered``, the share of the notice's words that are unchanged. Null and
    short texts have no spans. Repeated rows stay repeated, an empty table gives
    no rows, and other columns are ignored.
    """
    # Rows are told apart by 128 bits of their id and text, so ids may be null or repeated.
    # The array around the words has them made once, not again for each use below.
    texts = docs.select(
        F.col(id_col).alias("id"), F.explode(F.array(text_words(text_col))).alias("words"),
        *[F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias(name) for seed, name in enumerate(("k1", "k2"))],
    )
    known = F.broadcast(_known(docs.sparkSession, notices))
    places = known.select(
        "notice", "phrase", F.size("notice_words").alias("length"), F.when(F.col("phrase"), F.col("notice_words")).alias("phrase_words"),
        F.posexplode(word_runs("notice_words")).alias("place", "run"),
    )
    # So many words may be changed, added or missing; the small number makes up for rounding.
    changes = F.floor(F.col("length") * (1 - coverage) + 1e-9).cast("int")
    # Texts are cut into parts, each with room for a notice on both sides, so that a hit
    # carries few words however long its text is.
    room = 2 * max((len(n.text.split()) for n in notices), default=0) + RUN
    step = max(PART, room)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(step))
    parts = texts.select("k1", "k2", F.explode(F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.greatest(i - room, F.lit(0)).alias("from"),
        F.slice("words", F.greatest(i - room, F.lit(0)) + 1, step + 2 * room).alias("words"),
        F.slice("words", i + 1, F.lit(step + RUN - 1)).alias("own"),
    ))).alias("part")).select("k1", "k2", "part.*")
    row, diagonal = ["k1", "k2"], F.col("at") - F.col("place")
    begin = F.greatest(diagonal, F.lit(0)) - F.col("from") + 1
    runs = parts.select("k1", "k2", "start", "from", "words", F.posexplode(word_runs("own")).alias("nth", "run"))
    hits = runs.withColumn("at", F.col("start") + F.col("nth")).join(F.broadcast(places), "run").select(
        *row, "notice", "phrase", "length", diagonal.alias("diagonal"), "at",
        # The text from where the notice would begin, with room for added words.
        F.when(~F.col("phrase"), F.slice("words", begin, F.least(diagonal, F.lit(0)) + F.col("length") + changes)).alias("near"),
        (F.slice("words", begin, F.size("phrase_words")) == F.col("phrase_words")).alias("exact"),
    )
    notice = ["notice", "phrase", "length"]
    lines = hits.groupBy(*row, *notice, "diagonal").agg(
        F.first("near").alias("near"), F.count("*").alias("found"),
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("exact").alias("exact"),
    )
    # Phrases stay apart; other diagonals join the one before if it is at most three words away.
    along = Window.partitionBy(*row, "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > 3), F.lit(True))
    merged = (
        lines.withColumn("apart", apart.cast("int")).withColumn("line", F.sum("apart").over(along))
        .groupBy(*row, *notice, "line")
        .agg(
            F.min_by("near", "first").alias("near"), F.min_by("diagonal", "first").alias("first_diagonal"),
            F.max_by("diagonal", "last").alias("last_diagonal"), F.sum("found").alias("found"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("exact").alias("exact"),
        )
        # A changed word breaks three runs at most, so fewer hits can't be enough.
        .where(F.when(F.col("phrase"), F.col("exact")).otherwise(F.col("found") >= F.col("length") - (RUN - 1) - RUN * changes))
    )
    # From the begin by the first hit's diagonal to the end by the last one's.
    size = F.greatest(F.col("length") + F.col("last_diagonal") - F.greatest("first_diagonal", F.lit(0)), F.lit(0))
    letters = {name: _lettered(F.col(name), F.col("notice_words")) for name in ("passage", "notice_words", "needed")}
    unchanged = 1 - F.levenshtein(letters["passage"], letters["notice_words"]) / F.col("length")
    merged = (
        merged.join(known.drop("phrase"), "notice")
        .withColumn("passage", F.slice("near", F.lit(1), size))
        .withColumn("covered", F.when(F.col("phrase"), 1.0).otherwise(unchanged))
        .where(F.col("phrase") | (
            (F.col("covered") >= coverage - 1e-9) & letters["passage"].contains(letters["needed"])
            & ~F.arrays_overlap("passage", "unwanted")
        ))
    )
    span = F.struct(
        F.col("first").cast("bigint").alias("first_word"), (F.col("last") + RUN - 1).cast("bigint").alias("last_word"),
        "label", "phrase", "covered",
    )
    spans = merged.groupBy(*row).agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return texts.select(*row, "id", F.size("words").cast("bigint").alias("n_words")).join(spans, row, "left").select(
        F.col("id").alias(id_col), "n_words",
        F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"),
    )
