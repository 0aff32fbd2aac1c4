"""A trained aspect-sentiment classifier (Spark ML).

Everything is learned from hand-labelled notes. First the vocabulary: words
whose presence means that an aspect is labelled name that aspect; words that
go with positive or negative labels in its clauses carry that tone; words that
turn the tone of the others around negate. Then each (note, aspect) pair is
described by how many clauses name the aspect, and how many of those score
positive, negative or zero, or hold a negator, and a decision tree learns how
those counts map to the labels (``positive``, ``negative``, ``mixed``,
``neutral``, ``unknown``). Vocabulary and tree are saved together and reused
for the same training data and settings.

Features are native array expressions; fitting and prediction are Spark ML
stages, so nothing leaves the JVM per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.functions import strip_quotes
from dockyard.operators.sentiment import Lexicon, clause_scores, clauses, load_lexicon, with_aspect_labels
from dockyard.sources import fs

FEATURES = ("n_clauses", "n_positive", "n_negative", "n_zero", "n_negated")
# Least share of notes with a word in which the aspect it names is labelled.
KEYWORD_SHARE = 0.75
# Least mean tone (-1 to 1) of a word's clauses, and mean disagreement of a negator's.
TONE = 0.5
TURN = 0.2
MAX_DEPTH = 6
SEED = 7


def split_labels(labels: DataFrame, holdout_every: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows): label ids divisible by ``holdout_every`` are held out."""
    held = (F.col("label_id") % holdout_every) == 0
    return labels.where(~held), labels.where(held)


@dataclass(frozen=True)
class NoteClassifier:
    """A learned vocabulary and the tree over its clause counts."""
    words: Lexicon
    tree: PipelineModel


def learn_words(labels: DataFrame) -> DataFrame:
    """The vocabulary of labelled notes: word, role (``aspect``, ``positive``,
    ``negative``, ``negator``), aspect. Shares and means count one row more
    than there is, so a word seen once or twice proves nothing."""
    said = labels.select("label_id", "aspect", "sentiment", F.posexplode(clauses(strip_quotes("note_text"))).alias(
        "clause", "words"))
    words = said.select("label_id", "clause", "aspect", "sentiment", F.explode(F.array_distinct("words")).alias("word"))
    named = F.count_if(F.col("sentiment") != "unknown") / (F.count(F.lit(1)) + 1)
    keywords = (words.select("label_id", "aspect", "sentiment", "word").distinct()
                .groupBy("aspect", "word").agg(named.alias("share"))
                .where(F.col("share") >= KEYWORD_SHARE).select("aspect", "word"))

    # Tone of the other words in clauses that name the labelled aspect.
    toned = words.where(F.col("sentiment").isin("positive", "negative"))
    naming = toned.join(keywords, ["aspect", "word"], "left_semi").select("label_id", "clause").distinct()
    tone = F.when(F.col("sentiment") == "positive", 1).otherwise(-1)
    others = (toned.join(naming, ["label_id", "clause"], "left_semi")
              .join(keywords.select("word").distinct(), "word", "left_anti")
              .select("label_id", "clause", "word", tone.alias("tone")))
    mean = lambda c: F.sum(c) / (F.count(F.lit(1)) + 1)
    first = others.groupBy("word").agg(mean(F.col("tone")).alias("own"))
    rest = F.sum("own").over(Window.partitionBy("label_id", "clause")) - F.col("own")
    negators = (others.join(first, "word").withColumn("rest", rest).groupBy("word")
                .agg(mean(F.col("rest") * F.col("tone")).alias("agrees"))
                .where(F.col("agrees") < -TURN).select("word"))
    turned = others.join(negators, "word", "left_semi").select("label_id", "clause", F.lit(-1).alias("turn")).distinct()
    final = (others.join(negators, "word", "left_anti").join(turned, ["label_id", "clause"], "left")
             .groupBy("word").agg(mean(F.col("tone") * F.coalesce("turn", F.lit(1))).alias("own"))
             .where(F.abs("own") > TONE))
    none = F.lit(None).cast("string").alias("aspect")
    return (keywords.select("word", F.lit("aspect").alias("role"), "aspect")
            .unionByName(final.select("word", F.when(F.col("own") > 0, "positive").otherwise("negative").alias("role"), none))
            .unionByName(negators.select("word", F.lit("negator").alias("role"), none)))


def with_features(rows: DataFrame, note: Column, aspect: Column, lex: Lexicon) -> DataFrame:
    """Append the clause-count features of each row's note for its aspect."""
    pairs = [x for a, ws in sorted(lex.aspects.items()) for x in (F.lit(a), F.array(*map(F.lit, ws)))]
    none = F.array().cast("array<string>")
    keywords = F.coalesce(F.create_map(*pairs)[aspect], none) if pairs else none
    negators = list(lex.negators)
    scored = rows.withColumn("__scored", clause_scores(note, lex)).withColumn("__kw", keywords)
    mine = scored.withColumn("__mine", F.filter(
        F.coalesce("__scored", F.array().cast(scored.schema["__scored"].dataType)),
        lambda c: F.arrays_overlap(c["words"], F.col("__kw"))))
    neg = (lambda c: F.exists(c["words"], lambda w: w.isin(negators))) if negators else (lambda c: F.lit(False))
    return mine.select(
        *rows.columns,
        F.size("__mine").cast("double").alias("n_clauses"),
        F.size(F.filter("__mine", lambda c: c["score"] > 0)).cast("double").alias("n_positive"),
        F.size(F.filter("__mine", lambda c: c["score"] < 0)).cast("double").alias("n_negative"),
        F.size(F.filter("__mine", lambda c: c["score"] == 0)).cast("double").alias("n_zero"),
        F.size(F.filter("__mine", neg)).cast("double").alias("n_negated"))


def _pipeline(max_depth: int = MAX_DEPTH) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth, seed=SEED),
    ])


def fingerprint(labels: DataFrame, max_depth: int = MAX_DEPTH) -> str:
    """Identity of the training rows and settings (order-independent)."""
    h = labels.select(F.xxhash64("label_id", "note_text", "aspect", "sentiment").alias("h")).agg(
        F.sum(F.col("h").cast("decimal(38,0)")).alias("s"), F.count(F.lit(1)).alias("n")).first()
    return f"{int(h['s'] or 0) % (1 << 64):016x}_{h['n']}_{KEYWORD_SHARE}_{TONE}_{TURN}_{max_depth}"


def train_or_load(spark: SparkSession, labels: DataFrame, model_dir: str, max_depth: int = MAX_DEPTH) -> NoteClassifier:
    """Reuse the classifier saved for the same training rows (label_id,
    note_text, aspect, sentiment) and settings, else fit and save one."""
    path = f"{model_dir.rstrip('/')}/note-sentiment-{fingerprint(labels, max_depth)}"
    fitted = fs.exists(spark, f"{path}/tree/metadata")
    if not fitted:
        learn_words(labels).write.mode("overwrite").parquet(f"{path}/words")
    words = load_lexicon(spark.read.parquet(f"{path}/words"))
    if not fitted:
        rows = with_features(labels, strip_quotes("note_text"), F.col("aspect"), words)
        _pipeline(max_depth).fit(rows).write().overwrite().save(f"{path}/tree")
    return NoteClassifier(words, PipelineModel.load(f"{path}/tree"))


def predict(model: NoteClassifier, rows: DataFrame, note: Column, aspect: Column) -> DataFrame:
    """Add ``predicted``: the classifier's label of each row's note for its aspect."""
    feats = with_features(rows, note, aspect, model.words)
    indexer = model.tree.stages[0]
    out = model.tree.transform(feats if "sentiment" in rows.columns
                               else feats.withColumn("sentiment", F.lit(indexer.labels[0])))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return back.transform(out).select(*rows.columns, "predicted")


def evaluate(model: NoteClassifier, heldout: DataFrame, lex: Lexicon) -> DataFrame:
    """Per aspect: held-out rows, the classifier's accuracy and, on the same
    rows, the accuracy of the rule with the word list ``lex``."""
    aspects = sorted(lex.aspects)
    names = [f"__rule_{i}" for i in range(len(aspects))]
    ruled = with_aspect_labels(heldout, strip_quotes("note_text"), aspects, lex, names)
    rule = F.coalesce(*[F.when(F.col("aspect") == a, F.col(n)) for a, n in zip(aspects, names)], F.lit("unknown"))
    ruled = ruled.select(*heldout.columns, rule.alias("__rule"))
    pred = predict(model, ruled, strip_quotes("note_text"), F.col("aspect"))
    hit = lambda c: F.avg((c == F.col("sentiment")).cast("double"))
    return pred.groupBy("aspect").agg(F.count(F.lit(1)).alias("n"), hit(F.col("predicted")).alias("accuracy"),
                                      hit(F.col("__rule")).alias("rule_accuracy"))


def label_notes(model: NoteClassifier, notes: DataFrame, aspects: Sequence[str]) -> DataFrame:
    """One row per note and aspect with the classifier's label; ``notes`` has
    a ``note`` column."""
    pairs = notes.select("*", F.explode(F.array(*map(F.lit, aspects))).alias("aspect"))
    return predict(model, pairs, F.col("note"), F.col("aspect")).withColumnRenamed("predicted", "sentiment")
