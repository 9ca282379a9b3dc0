"""Main text of whole made-up pages, and vector scores beyond the exact range of doubles."""

import random

import numpy as np
from pyspark.sql import functions as F

from storylens.llm import main_text, vector_search

PROSE = "The river carried small stones to the sea while old ships waited for wind and rain to come again. "


def page(number):
    body = "".join(f"<p>{PROSE * 2}{number} {part}</p>" for part in range(3))
    return (
        f"<html><body><nav><ul><li><a href=x>Home</a></li><li><a href=y>News</a></li></ul></nav><article><h1>Story {number}</h1>"
        f"{body}</article><aside>Buy now</aside><footer>All rights reserved</footer></body></html>"
    )


def test_main_text_of_whole_pages(spark):
    clean = PROSE.strip()
    cases = {
        clean: clean,
        f"<body>{PROSE}<br> more &amp; more<nav>Home</nav></body>": f"{clean} more & more",
        f'<article><p>{PROSE}See <a class="related-link" href=x>this  page</a> for more.</p><p>{PROSE}</p></article>':
            f"{clean} See this page for more.\n\n{clean}",
        "<body><nav>Home</nav><footer>Rights</footer></body>": "",
        "": "", None: "",
    }
    for number in range(3):
        paragraphs = [f"{(PROSE * 2)}{number} {part}" for part in range(3)]
        cases[page(number)] = "\n\n".join([f"Story {number}", *paragraphs])
    training = [(page(number),) for number in range(200)]
    pages = spark.createDataFrame([(html,) for html in cases] + training, "html string")
    got = {row["html"]: row["text"] for row in pages.select("html", main_text.main_text_extractor(pages)("html").alias("text")).collect()}
    assert {html: got[html] for html in cases} == cases
    none = pages.limit(0)
    assert none.select(main_text.main_text_extractor(none)("html")).collect() == []


def test_scores_of_large_components_are_exact(spark):
    draw = random.Random(3)
    rows = [(number, [draw.uniform(-20_000, 20_000) for _ in range(64)]) for number in range(300)]
    rows += [(300, [x + 0.01 for x in rows[0][1]]), (301, rows[0][1])]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = vector_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0).collect()
    whole = {number: [int(np.floor(x * 1024)) for x in parts] for number, parts in rows}
    expected = []
    for query in range(0, 302, 50):
        scores = [(-sum(a * b for a, b in zip(whole[query], other, strict=True)), number) for number, other in whole.items() if number != query]
        expected += [(query, rank, number, -score) for rank, (score, number) in enumerate(sorted(scores)[:10], 1)]
    assert sorted(map(tuple, got)) == expected
