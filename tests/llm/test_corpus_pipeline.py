"""Stages of the corpus pipeline on small built tables."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import keep_good_text, keep_one_of_near_copies, mask_secrets, mix_languages


def test_near_copies_are_judged_by_row_not_by_id(spark):
    def text(n: int) -> str:
        return " ".join(f"w{n}x{i}" for i in range(40))

    # Made-up rows: ids 7 and null stand on different texts and on copies.
    rows = [(1, text(0)), (7, text(0)), (7, text(1)), (7, text(2)), (7, text(2)), (None, text(3)), (None, text(3)), (None, text(4)), (9, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.text for r in kept.collect()) == Counter([*map(text, range(5)), None, ""])


def test_every_reported_hex_string_is_masked(spark):
    # The numbers and digests are made up for the test.
    rows = [(1, "card 4111111111111111 end", 25), (2, "md5 d41d8cd98f00b204e9800998ecf8427e end", 40), (3, "plain", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    got = {r.doc_id: (r.text, r.n_chars) for r in mask_secrets(spark, docs, "").collect()}
    assert got == {1: ("card [secret] end", 17), 2: ("md5 [secret] end", 16), 3: ("plain", 5)}


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    rows = [(1, "a plain text", "en", 12, "s", "k", 5, "p"), (1, "a plain text", "en", 12, "s", "k", 5, "p"), (2, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, Score string, secrets string, tokens int, rate string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (keep_good_text, keep_one_of_near_copies, mask_secrets, mix_languages):
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns
        assert {tuple(r) for r in got.collect()} == set(rows), stage.__name__
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
