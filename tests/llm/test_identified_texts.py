"""Texts in no learned language go, all others stay."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quadro.llm.language_id import fit_language_model, keep_identified, loss_limits
from quadro.sources.stored import read_table


def test_gibberish_goes_and_labelled_texts_stay(spark, medium):
    documents = read_table(spark, medium, "documents").select("doc_id", "text", "lang")
    rng = random.Random(3)
    # made-up gibberish, in Cyrillic letters that no labelled text has
    strange = [(-k, " ".join("".join(rng.choices("абвгдежзиклмнопрст", k=6)) for _ in range(60)), None) for k in range(1, 21)]
    both = documents.unionByName(spark.createDataFrame(strange, documents.schema))
    model = fit_language_model(both)
    kept = keep_identified(both, model, loss_limits(both))
    lettered = documents.where(F.col("text").rlike(r"\p{L}"))
    assert kept.where("doc_id < 0").count() == 0
    # of the labelled texts those go that are in two languages or have signs after each word
    gone = lettered.where("lang IS NOT NULL").join(kept, "doc_id", "left_anti").select("doc_id").collect()
    assert sorted(r.doc_id for r in gone) == [32, 37, 39, 59, 89, 214, 247, 248, 342, 344, 370, 440, 581, 612]
    assert kept.where("lang IS NULL").count() >= 0.99 * lettered.where("lang IS NULL").count()


def test_labelled_gibberish_goes(spark):
    rng = random.Random(4)
    # made-up words of two languages, and gibberish that has a label all the same
    words = {"en": ["the", "thing", "with", "ought", "shown", "both"], "de": ["der", "zwei", "nicht", "einung", "pferd", "jung"]}
    rows = [(k, " ".join(rng.choices(words[lang], k=rng.randint(70, 90))), lang) for k in range(200) for lang in [("en", "de")[k % 2]]]
    rows += [(-k, " ".join("".join(rng.choices("абвгдежз", k=6)) for _ in range(30)), "en") for k in (1, 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = keep_identified(frame, fit_language_model(frame), loss_limits(frame))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(200))


def test_unlabelled_documents_stay(spark):
    frame = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    model = fit_language_model(frame)
    kept = keep_identified(frame, model, loss_limits(frame))
    assert [r.doc_id for r in kept.collect()] == [1]
