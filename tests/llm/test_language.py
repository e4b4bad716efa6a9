from pyspark.sql import functions as F

from panelcast.llm.language import gram_counts, held_out, identify_languages, learn_profiles


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    profiles = learn_profiles(docs.where(~held_out()), "doc_id", "text", "lang")
    found = identify_languages(docs.where(held_out()), profiles).join(docs, "doc_id").where("lang IS NOT NULL")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_rank_order_on_a_small_case():
    grams, counts = gram_counts("Aab, b")
    # Single letters: a twice, b twice; the space counts only inside longer n-grams.
    assert dict(zip(grams.tolist(), counts.tolist()))[ord("a")] == 2
    assert ord(" ") not in grams


def test_odd_rows(spark):
    rows = [(1, None, "en", 0.5), (2, " 12 !", "en", 0.5), (3, "the cat and the dog", "en", 0.5),
            (4, "der hund und die katze", "de", None), (4, "der hund und die katze", None, None), (5, "the", None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    profiles = learn_profiles(docs, "doc_id", "text", "lang")
    assert sorted(profiles) == ["de", "en"]
    got = {(r["doc_id"], r["lang_pred"]) for r in identify_languages(docs, profiles).collect()}
    assert got == {(1, "und"), (2, "und"), (3, "en"), (4, "de"), (5, "en")}
    assert all(0 <= r["score"] <= 1 for r in identify_languages(docs, profiles).collect())
    assert learn_profiles(docs.limit(0), "doc_id", "text", "lang") == {}
    assert {r["lang_pred"] for r in identify_languages(docs, {}).collect()} == {"und"}
