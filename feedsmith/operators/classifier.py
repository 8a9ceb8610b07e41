"""Classifiers over the characters of title and content: press releases, and the category of an article.

For press releases, features are pairs and single characters, hashed, so no word list or
segmentation is needed. Logistic regression is trained by Spark over all
rows, and the whole pipeline is saved as one model that scores raw rows.

Categories are told apart by single Chinese characters with naive Bayes, which
needs one pass over the articles.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizer, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import HAN_RANGE

# Training time grows with this number, for each partition and step.
FEATURES = 1 << 13
WORKING = ("_text", "_letters", "_pairs", "_terms", "_features", "_raw", "_chances", "_guess")


def _characters() -> list[Transformer]:
    """Steps from ``title`` and ``content`` to a vector; a null cell counts as empty."""
    # The space keeps the end of the title from forming a pair with the content.
    return [
        SQLTransformer(statement="SELECT *, concat(coalesce(title, ''), ' ', coalesce(content, '')) AS _text FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="_letters", pattern="(?s).", gaps=False),
        NGram(n=2, inputCol="_letters", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_letters, _pairs) AS _terms FROM __THIS__"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="_features"),
    ]


def train_classifier(rows: DataFrame, rounds: int = 15, penalty: float = 0.001) -> PipelineModel | None:
    """Model learned from ``title, content, label`` (1, or anything else for no); None unless both kinds occur."""
    rows = rows.select("title", "content", (F.col("label") == 1).cast("double").alias("label"))
    if rows.agg(F.countDistinct("label")).first()[0] < 2:
        return None
    learner = LogisticRegression(featuresCol="_features", rawPredictionCol="_raw", probabilityCol="_chances",
                                 predictionCol="_guess", maxIter=rounds, regParam=penalty)
    return Pipeline(stages=[*_characters(), learner]).fit(rows)


def scored(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``rows`` with ``score``, 0 to 1: how likely ``title`` and ``content`` are a press release; 0.5 without a model."""
    if model is None:
        return rows.withColumn("score", F.lit(0.5))
    return model.transform(rows).withColumn("score", vector_to_array("_chances")[1]).drop(*WORKING)


def train_categories(rows: DataFrame) -> PipelineModel | None:
    """Model that adds ``category`` to rows with ``title, content``, learned from such rows with a known ``category``.

    An article with several categories comes once for each. None without any
    rows. Smoothing is tiny: a character that a category never uses speaks
    strongly against it, however few articles the category has.
    """
    if rows.isEmpty():
        return None
    names = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    text = SQLTransformer(statement="SELECT *, concat(coalesce(title, ''), coalesce(content, '')) AS _text FROM __THIS__")
    letters = RegexTokenizer(inputCol="_text", outputCol="_letters", pattern=f"[{HAN_RANGE}]", gaps=False)
    # Every character of the range has a place.
    counts = CountVectorizer(inputCol="_letters", outputCol="_features", vocabSize=1 << 15)
    learner = NaiveBayes(featuresCol="_features", rawPredictionCol="_raw", probabilityCol="_chances", predictionCol="_guess",
                         smoothing=1e-6)
    learned = Pipeline(stages=[text, letters, counts, learner]).fit(names.transform(rows))
    name = IndexToString(inputCol="_guess", outputCol="category", labels=names.labels)
    return PipelineModel([*learned.stages, name])


def categorized(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``rows`` with ``category`` by ``title`` and ``content``; null without a model."""
    if model is None:
        return rows.withColumn("category", F.lit(None).cast("string"))
    return model.transform(rows).drop(*WORKING)
