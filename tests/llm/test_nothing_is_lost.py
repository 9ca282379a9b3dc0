"""Pipeline operators keep what they should keep and remove secrets whole."""

from storylens.llm import jaccard_join, secrets, toxicity

PROSE = "quiet rivers carry many small stones to the wide sea where old ships wait for wind "


def test_no_document_goes_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(i, f"{PROSE}{i}") for i in range(20)] + [(20, None), (21, "")], "doc_id long, text string")
    for labels in ([], [(1, None)], [(i, 0) for i in range(20)], [(i, 1) for i in range(20)]):
        assert toxicity.drop_toxic(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).count() == 22


def test_overlapping_secrets_leave_no_rest(spark):
    # Credentials made up for the test.
    key = "9k3jD8sLq0ZxV7bNm2Rt"
    texts = [
        f"use service-account-token={key}.tail99secretpart now", f"é token: {key} and AKIA{'Q7Z2' * 5}, end",
        f"password={key}password={key}", "nothing here", None, "", "token=abcdef",
    ]
    rows = [(i, text, len(text or ""), "mine") for i, text in enumerate(texts)]
    got = secrets.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string, n_chars long, secret_spans string"))
    assert got.columns == ["doc_id", "text", "n_chars", "secret_spans"]
    found = {row["doc_id"]: row for row in got.collect()}
    assert [found[i]["text"] for i in (3, 4, 5)] == ["nothing here", None, ""]
    assert found[0]["text"] == "use [secret] now" or found[0]["text"].endswith("[secret] now")
    for row in found.values():
        text = row["text"] or ""
        assert key not in text and "tail99" not in text and "Q7Z2" not in text and "abcdef" not in text
        assert row["secret_spans"] == "mine" and row["n_chars"] == len(text)


def test_a_unique_text_stays_when_another_row_has_its_id(spark):
    other = " ".join(f"w{i}" for i in range(40))
    rows = [(1, PROSE * 3, 5), (2, PROSE * 3, 5), (2, other, 5), (3, PROSE * 3, 5), (None, other, 5), (4, "x y", 5), (4, "x y", 5)]
    kept = jaccard_join.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, _extra int"))
    got = sorted(((row["doc_id"] or 0), row["text"]) for row in kept.collect())
    assert (2, other) in got and (1, PROSE * 3) in got and 3 not in [i for i, _ in got]
    assert [i for i, _ in got].count(4) == 1 and (0, other) in got
