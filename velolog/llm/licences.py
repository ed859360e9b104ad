"""Find licence notices in texts through a positional index of their rare words.

Each notice is known by its rarest words, by document frequency in the corpus
itself, and where they stand in it. A text's occurrences of these words are
looked up; those that agree on where the notice would begin count together, and
a notice is found when enough of its words do so and its key phrase is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolog.llm.storage import stored

# Phrases that name a licence outright, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, key phrase and wording of usual notices, as lower-case words.
NOTICES = [
    (
        "apache",
        "apache license",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
    ),
    (
        "cc-by",
        "creative commons attribution",
        "this work is licensed under a creative commons attribution 4 0 international license",
    ),
    (
        "gpl",
        "general public license",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "mit",
        "permission is hereby granted free of charge",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    (
        "mpl",
        "mozilla public license",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
]


def spaced_words(text: Column) -> Column:
    """The text's words in lower case, each between single spaces; a space for a text without words."""
    plain = F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.regexp_replace(F.concat(F.lit(" "), plain, F.lit(" ")), "^ +| +$", " ")


def word_count(spaced: Column) -> Column:
    """Words in a piece that begins and ends with a space."""
    return (F.char_length(spaced) - F.char_length(F.replace(spaced, F.lit(" "), F.lit(""))) - 1).cast("long")


def has_phrase(spaced: Column, phrase: str) -> Column:
    return F.contains(spaced, F.lit(f" {phrase} "))


def scan(docs: DataFrame, *, rare: int = 8, least: float = 0.6) -> DataFrame:
    """Licence labels of every row of ``docs`` (``doc_id``, ``text``).

    ``rare``: words that a notice is known by. ``least``: the share of their
    weight, the inverse document frequency, that must stand in place. Null texts
    and texts without words have no labels; equal texts get equal results.
    """
    spark = docs.sparkSession
    postings = spark.createDataFrame(
        [(label, word, place) for label, _, notice in NOTICES for place, word in enumerate(notice.split())],
        "label string, word string, place int",
    )
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for _, _, notice in NOTICES for w in notice.split()})])
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("spaced", spaced_words(F.col("text")))

    # Document frequencies over the whole corpus, then the rarest words of each notice.
    seen = text.select(F.explode(F.array_intersect(F.split("spaced", " "), vocabulary)).alias("word"))
    frequency = seen.groupBy("word").count()
    total = docs.count()
    by_rarity = Window.partitionBy("label").orderBy(F.desc("idf"), "word", "place")
    index = (
        postings.join(F.broadcast(frequency), "word", "left")
        .withColumn("idf", F.log((F.lit(total) + 1) / (F.coalesce("count", F.lit(0)) + 1)) + 1e-9)
        .withColumn("rarity", F.row_number().over(by_rarity))
        .filter(F.col("rarity") <= rare)
        .select("label", "word", "place", "idf")
    )
    index = spark.createDataFrame(index.collect(), index.schema)  # ``rare`` rows for each notice
    weights = index.groupBy("label").agg(F.sum("idf").alias("whole"))
    words = [r["word"] for r in index.select("word").distinct().orderBy("word").collect()]

    phrase = "|".join(NAMES)
    places = F.regexp_count("spaced", F.lit(f"(?<= )(?:{phrase})(?= )"))
    before_first = F.regexp_extract("spaced", f"(?s)^(.*? )(?:{phrase}) ", 1)
    before_last = F.regexp_extract("spaced", f"(?s)^(.* )(?:{phrase}) ", 1)
    named = F.array_compact(F.array(*[F.when(has_phrase(F.col("spaced"), p), F.lit(label)) for p, label in NAMES.items()]))
    keys = F.array_compact(F.array(*[F.when(has_phrase(F.col("spaced"), key), F.lit(label)) for label, key, _ in NOTICES]))
    split = F.split("spaced", " ")
    hits = F.filter(
        F.transform(split, lambda word, at: F.struct(word.alias("word"), at.alias("at"))),
        lambda hit: hit["word"].isin(words),
    )
    some = F.col("n_base") > 0
    rows = stored(
        text.withColumn("n_base", places.cast("long"))
        .withColumn("keys", keys)
        .select(
            "doc_id",
            F.md5("text").alias("digest"),
            F.greatest(word_count(F.col("spaced")), F.lit(0)).alias("n_words"),
            "n_base",
            F.when(some, word_count(before_first)).alias("first_word"),
            F.when(some, word_count(before_last)).alias("last_word"),
            F.when(some, F.array_sort(F.array_distinct(named))).otherwise(F.array().cast("array<string>")).alias("base"),
            "keys",
            F.when(F.size("keys") > 0, hits).alias("hits"),
        ),
        "licences",
    )
    found = (
        rows.filter(F.size("keys") > 0)
        .select("digest", "keys", F.explode("hits").alias("hit"))
        .select("digest", "keys", F.col("hit.word").alias("word"), F.col("hit.at").alias("at"))
        .distinct()  # copies of a text count once
        .join(F.broadcast(index), "word")
        .filter(F.array_contains("keys", F.col("label")))
        .groupBy("digest", "label", (F.col("at") - F.col("place")).alias("start"))
        .agg(F.sum("idf").alias("weight"))
        .join(F.broadcast(weights), "label")
        .withColumn("share", F.least(F.col("weight") / F.col("whole"), F.lit(1.0)))
        .filter(F.col("share") >= least)
        .groupBy("digest")
        .agg(F.collect_set("label").alias("found"), F.max("share").alias("share"))
    )
    return rows.join(found, "digest", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(
            F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))), ","
        ).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
