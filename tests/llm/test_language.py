"""Languages that are rare among the labelled texts. The texts are made up for the tests."""

from framewise.llm import language
from pyspark.sql import functions as F


def test_rare_languages_are_learned_from_large_tables(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_ROWS", 200)
    rows = [(i, f"the house and the garden of number {i}", "en") for i in range(5000)] + [(i, f"żółw łąką ścieżką ćmę {i}", "pl") for i in range(5000, 5012)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.fit(docs, F.lit(True))
    assert network.languages == ["en", "pl"]
    assert language.identified(docs.where("lang = 'pl'"), network).where("lang_pred = 'pl'").count() == 12
    assert language.shares({"en": 5000, "pl": 12, "de": 300}, 200) == {"pl": 12, "de": 94, "en": 94}
