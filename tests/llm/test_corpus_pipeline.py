import corpus_pipeline
from panelcast.llm.shared import written


def test_stages_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    extra = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "src0", 0), (-3, "123 456", "en", None, 7)],
                                  docs.schema)
    docs = docs.union(extra).selectExpr("*", "'x' AS score", "'x' AS component_id", "1 AS epoch")
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = written(stage(spark, docs, odd_dir))
        counts.append(docs.count())
        assert name == "packing" or docs.columns == columns
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert docs.select("doc_id").distinct().count() > 0


def test_texts_in_other_languages_of_the_same_script_are_dropped(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    texts = {
        -1: "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja "
            "omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.",
        -2: "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler ve birbirlerine "
            "karşı kardeşlik zihniyeti ile hareket etmelidirler.",
        -3: "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di "
            "coscienza e devono agire gli uni verso gli altri in spirito di fratellanza.",
        -4: "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience "
            "and should act towards one another in a spirit of brotherhood."}
    extra = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(extra, allowMissingColumns=True), "")
    assert [r["doc_id"] for r in kept.where("doc_id < 0").collect()] == [-4]
    assert kept.count() == docs.count() + 1


def test_a_repeated_row_is_kept_once(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    twice = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.union(docs), "")
    assert twice.columns == docs.columns
    assert sorted(r["doc_id"] for r in twice.collect()) == sorted(r["doc_id"] for r in once.collect())


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    # Made-up documents: one id names a good text, a copy of another document, and an empty text.
    good, other = (" ".join(f"{w}{i}" for i in range(200)) for w in ("word", "term"))
    rows = [(1, other, "en", "s"), (5, good, "en", "s"), (5, other, "en", "s"), (5, "", "en", "s"), (None, good + " end", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_good_quality(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((r for r in rows if r[1]), key=str)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.where("doc_id IS NOT NULL"), "")
    assert sorted(map(tuple, kept.collect())) == sorted([rows[0], rows[1], rows[3]])


def test_stages_on_no_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, odd_dir))
        assert docs.count() == 0


def test_whole_run(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.01")
    assert pieces.count() > 0 and pieces.where("length <= 0 OR offset + length > 2048").isEmpty()
