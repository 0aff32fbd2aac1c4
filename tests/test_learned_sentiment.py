import os
import tempfile

from pyspark.sql import functions as F

from dockyard.operators import learned_sentiment as learned
from dockyard.operators.sentiment import load_lexicon
from dockyard.sources.tables import read_table


def test_classifier_meets_the_held_out_bar_and_is_reproducible(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    lex = load_lexicon(read_table(spark, d, "sentiment_words"))
    train, held = learned.split_labels(read_table(spark, d, "note_labels"))
    model_dir = tempfile.mkdtemp(prefix="models-")
    model = learned.train_or_load(spark, train, model_dir)
    ev = learned.evaluate(model, held, lex)
    total = ev.agg((F.sum(F.col("accuracy") * F.col("n")) / F.sum("n")).alias("a")).first()["a"]
    assert total >= 0.85
    again = learned.train_or_load(spark, train, model_dir)
    notes = spark.createDataFrame([("Traffic was terrible, but the weather was good.",),
                                   ("Weather was not good.",)], "note string")
    a = sorted(map(tuple, learned.label_notes(model, notes, ["traffic", "weather"]).collect()))
    b = sorted(map(tuple, learned.label_notes(again, notes, ["traffic", "weather"]).collect()))
    assert a == b
    assert ("Weather was not good.", "weather", "negative") in a
