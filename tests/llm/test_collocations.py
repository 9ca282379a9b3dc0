"""Phrase mining against a count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from storylens.llm.collocations import association, find_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def all_phrases(rows, most, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, seen in counts.items():
        candidates = {phrase: a for phrase, a in seen.items() if len(phrase) > 1 and a >= least}
        longer = Counter()
        for phrase, a in candidates.items():
            if len(phrase) == 3:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        rows = []
        for phrase, a in candidates.items():
            if len(phrase) == 3 or 100 * longer[phrase] < 50 * a:
                score, k = min((10**6 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("most", [1, 5, 40, 2000])
def test_equals_a_count_of_all_phrases(spark, most):
    draw = random.Random(most)
    fixed = ["new York city", "ad hoc", "Æ ß é", "of the", "by and large"]
    rows = [(None, None), ("en", ""), ("en", "one"), ("de", " \n\t."), ("fr", "zwei wörter")]
    for lang in ("en", "de", None):
        for _ in range(60):
            words = [draw.choice(fixed) if draw.random() < 0.3 else f"w{int(draw.expovariate(0.2))}" for _ in range(60)]
            rows.append((lang, "".join(w + draw.choice([" ", " ", " ", "\t", "  ", ". ", "\n"]) for w in words)))
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows + rows[-3:]], "lang string, text string, n int, word string")
    got = sorted(map(tuple, find_collocations(docs, most, 4).collect()))
    assert got == all_phrases(rows + rows[-3:], most, 4)


def test_no_rows(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_scores_of_very_high_counts_are_exact(spark):
    counts = [(10**13 + 7, 10**13 + 9, 3 * 10**13 + 1), (99_999_999_999_999,) * 3, (10, 10**14 - 1, 11)]
    frame = spark.createDataFrame(counts, "a long, l long, r long")
    assert [row[0] for row in frame.select(association("a", "l", "r")).collect()] == [
        10**6 * a * a // (left * right) for a, left, right in counts
    ]
