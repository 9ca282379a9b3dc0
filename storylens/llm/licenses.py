"""License statements in texts, found by votes for common diagonals.

Every run of two words of a document is joined with the places where license
templates hold it. Runs copied from a template agree on the offset between text and
template, the diagonal, so votes are counted per diagonal. Neighbouring diagonals
of a long template are merged, which tolerates inserted or missing words, and the
merged span must cover enough of the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storylens.llm.hashing import ALPHANUMERIC, shingle_hashes, word_hashes

RUN_WORDS = 2
#: Phrases that name a license by themselves, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening or characteristic passages of license texts, and their labels.
PASSAGES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files, to deal in the Software without restriction, including without limitation the rights to"
    " use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."
    " You may obtain a copy of the License at": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
    " License as published by the Free Software Foundation, either version 3 of the License, or any later version": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: Redistributions of source code must retain the above copyright notice": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
    "This work is licensed under a Creative Commons Attribution": "cc-by",
}
#: Pairs of these words are in any text and get no vote.
COMMON_WORDS = frozenset("a an and any as at be by for from in is it no not of on or that the this to was with you".split())
#: Share of a passage's pairs a span must hold, and the words that may be added or missing between two parts.
LEAST_COVER = 0.6
GAP_WORDS = 8


def template_places() -> list[tuple[int, int, int, int, str, bool]]:
    """Rows of (run, template, place, voting runs of the template, label, whether a phrase)."""
    rows = [(0, -1, 0, 1, "", False)]
    for number, (text, label) in enumerate([*PHRASES.items(), *PASSAGES.items()]):
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        runs = shingle_hashes(word_hashes(text, ALPHANUMERIC), RUN_WORDS).view(np.int64)
        phrase = text in PHRASES
        kept = [
            place for place in range(len(runs))
            if phrase or not COMMON_WORDS.issuperset(words[place : place + RUN_WORDS])
        ]
        rows += [(int(runs[place]), number, place, len(kept), label, phrase) for place in kept]
    return rows


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word count and runs of each text, after a first entry of 0 that stands for the text itself."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            words = [word_hashes(text.as_py(), ALPHANUMERIC) for text in part.column(2)]
            runs = [
                np.concatenate([[np.uint64(0)], shingle_hashes(w, RUN_WORDS) if len(w) >= RUN_WORDS else w[:0]])
                for w in words
            ]
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(runs).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([len(w) for w in words], pa.int64()), lists],
                ["row", "doc_id", "n_words", "runs"],
            )


def license_spans(docs: DataFrame) -> DataFrame:
    """License statements in ``docs`` (``doc_id``, ``text``), one row per document and statement.

    Returns ``row`` (a key of the input row), ``doc_id``, ``n_words``, ``label``, ``phrase``
    (whether an exact phrase), ``first`` and ``last`` (word places, from 0) and
    ``cover`` (share of the template). Each document also has one row with a NULL
    label, so documents without statements, or without text, are kept.
    """
    templates = docs.sparkSession.createDataFrame(
        template_places(), "run long, template int, place int, runs int, label string, phrase boolean"
    )
    votes = (
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_runs, "row long, doc_id long, n_words long, runs array<long>")
        .select("row", "doc_id", "n_words", F.posexplode("runs").alias("at", "run"))
        .join(F.broadcast(templates.withColumnRenamed("runs", "template_runs")), "run")
        .groupBy("row", "doc_id", "n_words", "template", "label", "phrase", "template_runs",
                 (F.col("at") - 1 - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last"))
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal", "first")
    apart = (F.col("diagonal") - F.lag("diagonal").over(along) > GAP_WORDS) | F.col("phrase")
    merged = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("row", "doc_id", "n_words", "template", "label", "phrase", "template_runs", "span")
        .agg((F.min("first") - 1).alias("first"), (F.max("last") + RUN_WORDS - 2).alias("last"),
             F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held"))
        .withColumn("cover", F.col("held") / F.col("template_runs"))
    )
    whole = F.when(F.col("phrase"), F.col("cover") == 1).otherwise(F.col("cover") >= LEAST_COVER)
    return merged.where((F.col("template") < 0) | whole).select(
        "row", "doc_id", "n_words", F.when(F.col("template") >= 0, F.col("label")).alias("label"),
        "phrase", "first", "last", "cover",
    )


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and labels of every document of the folder."""
    spans = license_spans(spark.read.parquet(f"{root}/documents.parquet"))
    phrase = F.col("phrase") & F.col("label").isNotNull()

    def labels(column: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(column)), ",")

    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first"))).cast("long").alias("last_word"),
        labels(F.when(phrase, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("cover"))), F.lit(0.0)).alias("score"),
    ).drop("row")
