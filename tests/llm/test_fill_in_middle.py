"""Cut places against a plain search, and exact round trips."""

import random
import re

import numpy as np
import pytest

from storylens.llm.fill_in_middle import CONTAINER, CutSet, cut_places, rearrange, restore

TOKEN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
TEXTS = [
    None, "", " ", "a", " a ", "one two", "\x0b  x\n\n", "ends in space \t", "has <M> a mark", "𝒳 é  long  gap",
    "<", "< P>", "word " * 40_000, "x" * 200_000 + " y", "twice", "twice",
]


def drawn(draw, share):
    return np.flatnonzero(np.array([draw.random() < share for _ in range(3 * CONTAINER)]))


def test_places_are_found_in_every_container_shape():
    draw = random.Random(3)
    sets = {
        "array": drawn(draw, 0.01), "bitmap": drawn(draw, 0.4), "runs": np.arange(5, 2 * CONTAINER + 9),
        "one": np.array([0]), "gap": np.array([0, 5 * CONTAINER]),
    }
    for name, offsets in sets.items():
        places = CutSet(offsets)
        shapes = {shape for shape, _ in places.containers}
        assert name in shapes or name in ("one", "gap")
        ranks = {0, len(offsets) - 1, *(draw.randrange(len(offsets)) for _ in range(200))}
        assert len(places) == len(offsets)
        assert all(places.select(rank) == offsets[rank] for rank in ranks)


def test_cut_places_are_the_ends_of_words():
    for text in TEXTS[1:]:
        places = cut_places(text)
        assert [places.select(k) for k in range(min(len(places), 50))] == [
            0, *(match.end() for match in re.finditer(TOKEN, text))
        ][:50]


@pytest.fixture(scope="module")
def made(spark):
    rows = [(number, text, "x", 1) for number, text in enumerate(TEXTS * 12)] + [(None, "no id here", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    frame = rearrange(docs)
    return frame.withColumn("restored", restore(frame["output"], frame["form"])).collect()


def test_texts_come_back(made):
    assert len(made) == 12 * len(TEXTS) + 1
    assert all(row["restored"] == row["text"] for row in made)
    assert {row["form"] for row in made} == {"plain", "psm", "spm"}


def test_parts_stand_where_their_form_says(made):
    for row in made:
        text, form = row["text"], row["form"]
        if form == "plain":
            assert row["output"] == text and row["prefix_chars"] is None
            continue
        first, second = row["prefix_chars"], row["prefix_chars"] + row["middle_chars"]
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        assert row["output"] == {
            "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}",
        }[form]


def test_no_rows(spark):
    assert rearrange(spark.createDataFrame([], "doc_id long, text string")).collect() == []
