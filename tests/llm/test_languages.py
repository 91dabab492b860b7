"""Language identification: held-out accuracy, and rows with nothing to go by."""

from claimsight.llm import jobs, languages


def test_held_out_accuracy(spark, medium_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang").collect()}
    rows = jobs.document_languages(spark, medium_dir).collect()
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.97 * len(held_out)


def test_odd_rows(spark):
    known = [("the cat and the dog " * 3, "en"), ("der Hund und die Katze", "de"), ("le chat et le chien", "fr"), ("xuxu xaxa xixi", "xx"), (None, "en"), ("who", None)]
    docs = spark.createDataFrame(known, "text string, lang string")
    model = languages.learn(docs)
    texts = spark.createDataFrame([(None, 1), ("", 1), ("123 !? \U0001F600", 1), ("the dog and the cat", 1), ("xaxa xuxu", 1)], "text string, language int")
    found = [r.language.language for r in languages.identify(texts, model).collect()]
    assert found == ["und", "und", "und", "en", "xx"]
    assert languages.identify(texts, languages.learn(docs.limit(0))).first().language.language == "und"


def test_copies_do_not_displace_other_texts(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(languages, "_fit", lambda names, x: learned.extend(names))
    rows = [(f"text number {i}", "en") for i in range(30)] + [("the same text", "en")] * 3000
    languages.learn(spark.createDataFrame(rows, "text string, lang string"), examples=40)
    assert learned == ["en"] * 31
