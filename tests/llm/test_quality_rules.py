"""Measures against a plain count, and verdicts on made-up hosts."""

import random
import re
from collections import Counter

from storylens.llm.quality_rules import judge_documents

SCHEMA = "doc_id long, text string, source string, host int, kept string"


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts, inside = Counter(runs), set()
    for at, run in enumerate(runs):
        if counts[run] > 1:
            inside |= {at, at + 1, at + 2}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)
    )


def prose(seed, count=80):
    draw = random.Random(seed)
    return " ".join(f"word{draw.randrange(10**6)}" for _ in range(count))


def test_measures_equal_a_plain_count(spark):
    draw = random.Random(5)
    texts = [None, "", " \n ", "a a a", "a a a a", "a\x0bb c", "x\r\nx\r\nx", prose(1, 30_000), "é ß # é ß # é"]
    texts += ["".join(draw.choice(["a ", "b ", "c\n", "#|", "\n", "é\t"]) for _ in range(200)) for _ in range(100)]
    rows = [(number, text, None, 1, "x") for number, text in enumerate(texts)]
    got = judge_documents(spark.createDataFrame(rows, SCHEMA)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert {row[0]: tuple(row[1:]) for row in got} == {number: measures(text) for number, text in enumerate(texts)}
    assert len(got) == len(texts)


def test_hosts_are_judged_by_their_documents(spark):
    poor, rows = "spam " * 80, []
    for number in range(60):
        rows.append((len(rows), prose(number), "good", 1, "x"))
        rows.append((len(rows), poor if number % 10 else prose(number), "bad", 1, "x"))
        rows.append((len(rows), prose(number), f"tiny{number}", 1, "x"))
        rows.append((len(rows), prose(number), None, 1, "x"))
    rows += [(1000, poor, "once", 1, "x"), (1001, poor, None, 1, "x"), (1001, poor, None, 1, "x"), (None, prose(1), "good", 1, "x")]
    got = judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((row["doc_id"], row["host"]) for row in got) == Counter((row[0], row[2]) for row in rows)
    kept = {(row["doc_id"], row["host"]): row["kept"] for row in got}
    assert kept == {(row[0], row[2]): row[1] != poor and row[2] != "bad" for row in rows}
    rates = {row["host"]: row["failure_rate"] for row in got}
    # One poor document says little about a host: its rate is drawn towards the others'.
    assert rates["good"] < rates["once"] < rates["bad"] and rates[None] is None


def test_small_hosts_get_their_verdict_too(spark):
    poor = "spam " * 80
    rows = [(number, prose(number % 7), f"host{number // 4}", 1, "x") for number in range(6000)]
    rows += [(10_000 + number, prose(1) if number % 4 == 0 else poor, f"bad{number // 4}", 1, "x") for number in range(400)]
    got = judge_documents(spark.createDataFrame(rows, SCHEMA))
    assert got.where("kept").count() == 6000
    assert got.count() == 6400


def test_no_rows(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).collect() == []
