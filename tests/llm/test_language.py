from pyspark.sql import functions as F

from vigil.llm import language


def test_held_out_documents_are_recognised(spark, small):
    found = language.document_languages(spark, small)
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    row = found.where("held_out and lang_pred <> 'und'").join(docs, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score"), F.max("score")).first()
    assert row[0] > 0.95 and 0 <= row[1] <= row[2] <= 1
    assert found.count() == docs.count()


def test_odd_texts(spark):
    # made-up sentences in two languages
    english = ["the weather was lovely and they walked through the old town", "she thought that nothing would change there"]
    german = ["das Wetter war schön und sie gingen durch die alte Stadt", "sie dachte dass sich dort nichts ändern würde"]
    rows = [(t, "en") for t in english * 2] + [(t, "de") for t in german] + [(None, "en"), ("", "fr"), ("text", None)]
    shelves = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert list(shelves) == ["de", "en"]
    texts = [None, "", "123 !?", "the old town was lovely", "die alte Stadt war schön", "die alte Stadt war schön " * 9000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "i int, text string, lang string")
    got = {r.i: r.f for r in df.select("i", language.language(F.col("text"), shelves).alias("f")).collect()}
    assert [got[i].lang for i in range(6)] == ["und", "und", "und", "en", "de", "de"]
    assert [got[i].score for i in range(3)] == [0, 0, 0]
    assert df.limit(0).select(language.language(F.col("text"), shelves)).count() == 0
    nothing = df.select(language.language(F.col("text"), {}).alias("f")).select("f.lang").distinct().collect()
    assert [r.lang for r in nothing] == ["und"]
    only = df.where("i = 3").select(language.language(F.col("text"), {"en": shelves["en"]}).alias("f")).first().f
    assert (only.lang, only.score) == ("en", 1.0)
