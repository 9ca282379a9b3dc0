"""Corpus operators on small rows built here, odd ones included, against brute force."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from storylens.llm import (
    archives, decontamination, jaccard_join, licenses, main_text, mixing, secrets, surrogates, toxicity, vector_search,
)
from storylens.session import scratch_path

DOCS = "doc_id long, text string, source string, size string, copies int, component_id string, n_chars long"


def words(seed, count):
    draw = random.Random(seed)
    return [f"w{draw.randrange(10**6)}" for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    base = words(1, 60)
    near = [*base[:30], "other", *base[31:]]
    # The credential and the address are made up for the test.
    return [
        (1, " ".join(base), "a"), (2, " ".join(base), "a"), (3, " ".join(near), None), (4, " ".join(words(2, 60)), "b"),
        (5, None, "b"), (6, "", "b"), (7, " \n", "a"), (8, "one two", "a"), (9, "ONE two", "a"), (None, "no id", "a"),
        (10, "token = 'abcdef123456' " * 2 + "MIT License mit license x.1@example.com", "c"),
        (11, " ".join(words(3, 60_000)), "c"), (8, "one two", "a"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, s, "x", 7, "y", len(t or "")) for i, t, s in texts], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def linked_groups(rows):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
            for w in ((text or "").lower().split() for _, text in rows)]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    return sorted((row[0], len(s), min(r[0] for r, g in zip(rows, group) if g == own)) for row, s, own in zip(rows, sets, group))


def test_similarity_join_equals_brute_force(spark):
    rows, number = [], itertools.count(1)
    for seed, size in enumerate((4, 6, 9, 14, 25, 60, 150, 400)):
        base = words(seed, size)
        rows.append((next(number), " ".join(base)))
        for changes in range(6):
            copy, draw = list(base), random.Random(changes)
            for _ in range(changes):
                copy[draw.randrange(size)] = f"new{draw.randrange(10**6)}"
            rows.append((next(number), " ".join(copy)))
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == linked_groups(rows)


def test_similarity_join_of_odd_rows(docs, texts, none):
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard_join.near_duplicate_groups(docs).collect()}
    assert (got[2], got[5], got[6], got[7], got[9]) == ((56, 1), (0, 5), (0, 6), (0, 7), (1, 8))
    kept = jaccard_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 10, 11]
    assert jaccard_join.keep_one_per_group(none).count() == 0


def test_secrets_equal_a_plain_search(docs, texts, none):
    pattern = re.compile(secrets.ASSIGN)
    for row in secrets.find_secrets(docs).collect():
        expected = [(m.start(), m.end()) for m in pattern.finditer(row.text or "") if len(m[1]) >= 6]
        assert [(s.start, s.end) for s in row.secret_spans if s.kind == "assign"] == expected
    clean = secrets.redact_secrets(docs)
    assert clean.columns == docs.columns
    assert clean.where("text like '%abcdef123456%'").count() == 0
    assert clean.count() == docs.count() and secrets.redact_secrets(none).count() == 0


def test_entropy_of_sliding_windows(spark):
    # Made-up strings.
    values = ["a" * 25, "abcdefghijklmnopqrst", "aaaaaaaaaaaaaaaaaaaaabcdefghijk0123456789XYZ", "0f" * 15]

    def entropy(text):
        return -sum(text.count(c) / 20 * np.log2(text.count(c) / 20) for c in set(text))

    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.peak_entropy(F.col("v")).alias("e"))
    for row in df.collect():
        assert row.e == pytest.approx(max(entropy(row.v[i : i + 20]) for i in range(len(row.v) - 19)), abs=1e-9)


def test_random_strings_are_secrets_and_paths_are_not(spark):
    # Made-up random strings and paths.
    draw = random.Random(4)
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(draw.choices(base64, k=size)) for size in (64, 172, 344) for _ in range(40)]
    token = "9k3jd8s7qpw2xv5mzt4b6"
    keys += [f"auth={token}", f"xoxb-{token}", f"id_{token}_x", f"http://localhost/files/{token}", keys[-1] * 300]
    others = [
        "http://localhost/News/Articles/2026/AboutUs", "a.com/News/Articles/2026/About-Us/page2", "/" * 100_000,
        "a/-" * 50_000, "A1b-" * 500, "one-two-three-four-five-2026",
    ]
    rows = [(text, True) for text in keys] + [(text, False) for text in others]
    found = secrets.find_secrets(spark.createDataFrame(rows, "text string, secret boolean"))
    for row in found.collect():
        assert any(span.kind == "entropy" for span in row.secret_spans) == row.secret, row.text[:80]


def test_surrogates_keep_identity_and_type(spark, docs, none):
    # Made-up people, addresses and numbers.
    text = "Mrs. Anna Berg, ANNA.b@x.com, anna.b@X.com, +1 (323) 555-9830, (323) 555-9830, 10.0.0.1, 4111 1111 1111 1111"
    fresh, found = surrogates.replace_entities(text, b"key", {})
    parts = fresh.split(", ")
    assert found == 8 and parts[1] == parts[2] and parts[3].endswith(parts[4])
    assert surrogates._luhn_digit(re.sub(r"\D", "", parts[6])[:-1]) == int(parts[6][-1])
    assert parts[0].split()[1].endswith("a") and not {"Anna", "Berg"} & set(fresh.split())
    assert len({surrogates.permuted(n, 1000, b"key", "k") for n in range(1000)}) == 1000
    got = surrogates.replace_personal_data(docs, b"key")
    assert got.where("text like '%x.1@%'").count() == 0 and got.count() == docs.count()
    assert surrogates.replace_personal_data(none, b"key").count() == 0


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 30
    rows = [(3, "http://a/ b", page), (1, None, page), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "x" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = archives.write_packages(pages, scratch_path(spark, "archives"))
    got = {row.page_id: tuple(row)[1:] for row in archives.describe_records(packages).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        kind = ("revisit", 1) if page_id == 3 else ("response", None)
        assert got[page_id] == (len(data), hashlib.sha256(data).hexdigest(), *kind)
    payloads = {warc["warc-record-id"]: body for row in packages.collect() for warc, _, body in archives.read_package(row.path)}
    assert payloads["<urn:page:1>"].decode() == page
    assert archives.describe_records(archives.write_packages(pages.limit(0), scratch_path(spark, "none"))).count() == 0


def test_mix_reaches_targets(docs, none):
    sizes, weights = {"a": 100, "b": 100, "c": 10}, {"a": 5, "b": 2, "c": 1}
    targets = mixing.target_amounts(sizes, weights, 315)
    assert targets == {"a": 200.0, "b": 95.0, "c": 20.0}
    taken = mixing.route_words({("a",): 50, ("a", "b"): 60, ("b",): 10}, {"a": 100.0, "b": 80.0})
    assert sum(taken.values()) == pytest.approx(180) and all(taken[p] <= 2 * s for p, s in {("a",): 50, ("b",): 10}.items())
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mix_documents(none).count() == 0


def test_toxicity_learns_and_handles_odd_rows(spark, docs, none):
    draw = random.Random(5)
    rows = [(n, " ".join([*words(n % 97, 20), *(["nasty", "vile"] if n % 4 == 0 else [])])) for n in range(1500)]
    draw.shuffle(rows)
    labelled = spark.createDataFrame([(n, n % 4 == 0) for n, _ in rows], "doc_id long, bad boolean").select(
        "doc_id", F.col("bad").cast("int").alias("toxic"))
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    score = toxicity.toxicity_scorer(corpus, labelled)
    held = corpus.where(toxicity.held_out(F.col("doc_id"))).select("doc_id", score("text").alias("score")).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in held) >= 0.98 * len(held)
    assert docs.select(score("text").alias("s")).where("s between 0 and 1").count() == docs.count()
    assert toxicity.drop_toxic(none, labelled).count() == 0
    assert toxicity.drop_toxic(docs, labelled.limit(0)).columns == docs.columns


def test_vector_search_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    points = [[float(x) for x in v] for v in draw.normal(size=(300, 8))] + [[0.5] * 8] * 40
    rows = [(n, v) for n, v in enumerate(points)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (0, points[0])]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = [(r.row, r.vec_id, np.array(r.vector)) for r in vectors.collect()]
    expected = []
    for row, query_id, query in whole:
        if query_id % 50 == 0:
            best = sorted((-int(v @ query), i) for r, i, v in whole if r != row)[:10]
            expected += [(query_id, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    got = vector_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert vector_search.top_inner_products(vectors.limit(0), F.lit(True)).count() == 0


def test_license_phrases_and_passages(spark, docs, none):
    passage = next(iter(licenses.PASSAGES)).replace("free of charge", "at no charge")
    rows = [(1, f"x y {passage} z"), (2, "Under CC-BY and the Apache\nLicense"), (3, "mit license mit license"), (4, None), (5, "mit")]
    spans = licenses.license_spans(spark.createDataFrame(rows, "doc_id long, text string")).where("label is not null").collect()
    assert sorted((s.doc_id, s.label, s.phrase, s.first) for s in spans if s.doc_id > 1) == [
        (2, "apache", True, 5), (2, "cc-by", True, 1), (3, "mit", True, 0), (3, "mit", True, 2)]
    assert [(s.label, s.phrase) for s in spans if s.doc_id == 1] == [("mit", False)]
    assert licenses.license_spans(docs).where("label is null").count() == docs.count()
    assert licenses.license_spans(none).count() == 0


def test_benchmark_passages_survive_small_edits(spark, docs, none):
    item = " ".join(words(2, 40))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "tiny"), (10, " ".join(words(9, 40)))], "item_id long, text string")
    edited = item.upper().replace(" ", "\n", 3)[:100] + "é" + item[102:]
    corpus = spark.createDataFrame([(1, f"é {edited} end"), (2, item[: len(item) // 2]), (3, None)], "doc_id long, text string")
    found = corpus.select("doc_id", F.inline(decontamination.benchmark_hits(benchmark))).collect()
    assert [(row.doc_id, row.item_id, row.start) for row in found] == [(1, 7, 2)]
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.where("doc_id = 4").count() == 0 and kept.count() == docs.count() - 1
    assert decontamination.drop_contaminated(none, benchmark.limit(0)).count() == 0


def test_main_text_leaves_out_everything_else(spark):
    # Made-up pages.
    body = "".join(f"<p>Paragraph {n} tells a part of the story &amp; more, in enough words to read.</p>" for n in range(4))
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav>{open}<h1>Head\n line</h1>"
            + body + "<div class='comments'><p>First! I liked this story very much, thanks for writing it.</p></div>{close}"
            "<aside>Other stories</aside><footer>&copy; us</footer></body>")
    marked = [(n, page.format(open="<article>", close="</article>")) for n in range(20)]
    pages = spark.createDataFrame([*marked, (30, None), (31, ""), (32, "plain < text")], "page_id long, html string")
    texts = {row.page_id: row.text for row in pages.select("page_id", main_text.main_text_extractor(pages)("html").alias("text")).collect()}
    blocks = texts[0].split("\n\n")
    assert blocks[0] == "Head line" and len(blocks) == 5 and blocks[1].startswith("Paragraph 0 tells a part of the story & more")
    assert texts[30] == texts[31] == ""


def test_main_text_survives_names_of_the_layout(spark):
    # Made-up pages.
    body = "".join(
        f"<p>Paragraph {n} tells a part of the story, in enough words to be read as a paragraph of its own.</p>" for n in range(3)
    )
    comments = (
        "<div class='comments'><article class='comment'><p>First! I liked this long story very much, and I thank you all"
        " for writing it down.</p></article></div>"
    )
    page = "<html><body class='no-sidebar'><nav><a href=/>Home</a></nav>{}<footer>us</footer></body></html>"
    layouts = [
        "<article>{}</article>", "<main class='site-main no-sidebar'>{}</main>", "<article class='post category-social'>{}</article>",
        "<article class='social'>{}</article>", "<div class='sidebar-layout'><main>{}</main></div>",
        "<article><div class='social-entry'>{}</div></article>", "<svg class='icon'/><article>{}</article>",
    ]
    rows = [(n, page.format(layouts[0].format(body + comments))) for n in range(100, 120)]
    rows += [(n, page.format(layout.format(body) + comments)) for n, layout in enumerate(layouts)]
    rows.append((len(layouts), page.format(f"<div class='sidebar-layout'>{body}</div>")))
    pages = spark.createDataFrame(rows, "page_id long, html string")
    for row in pages.select("page_id", main_text.main_text_extractor(pages)("html").alias("text")).collect():
        blocks = row.text.split("\n\n")
        assert len(blocks) == 3 and all(block.startswith("Paragraph") for block in blocks), (row.page_id, row.text)
