"""Jobs that train models: the press-release classifier, categories of untagged articles and the word clusters."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import non_empty, unit_hash
from ..operators import articles as A
from ..operators import corpus as C
from ..operators.classifier import categorized, scored, train_categories, train_classifier
from ..operators.word_vectors import cluster_lines, clustered_words, word_lines
from ..session import work_folder
from ..sinks.text import write_text
from ..sources.delimited import read_corpus
from ..sources.tables import table

HELD_OUT = 0.2


def weakly_labelled(spark: SparkSession, root: str) -> DataFrame:
    """``value, title, content, label, held_out``: distinct corpus lines that the weak rules call a release (1) or not (-1)."""
    lines = read_corpus(table(spark, root, "corpus_lines").select("value").distinct(), keep_value=True)
    yes, no = C.is_weak_positive(), C.is_weak_negative()
    labelled = lines.where(yes | no).withColumn("label", F.when(yes, 1).otherwise(-1))
    return labelled.select("value", "title", "content", "label", (unit_hash("1", "value") < HELD_OUT).alias("held_out"))


def run_release_classifier(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Train on the lines that aren't held out, save the model, and score the others with the saved model.

    Without lines of both kinds there is nothing to learn: no model is saved
    and every score is 0.5.
    """
    paths = {"model": f"{out}/model", "scores": f"{out}/scores"}
    lines = weakly_labelled(spark, root)
    model = train_classifier(lines.where("NOT held_out"))
    if model is not None:
        model.write().save(paths["model"])
        model = PipelineModel.load(paths["model"])
    scored(lines.where("held_out"), model).select("value", "label", "score").write.mode("errorifexists").parquet(paths["scores"])
    return paths


def train_release_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out corpus lines with their weak label and the classifier's score."""
    return spark.read.parquet(run_release_classifier(spark, root, work_folder(spark, "classifier"))["scores"])


def run_article_categories(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Learn categories from articles with text tags, save the model, and assign one to every article without."""
    paths = {"model": f"{out}/model", "categories": f"{out}/categories"}
    articles = table(spark, root, "articles").where(non_empty("content"))
    tagged = F.size(A.text_tags(articles)) > 0
    model = train_categories(A.with_top_categories(articles.where(tagged), table(spark, root, "tag_dictionary"))
                             .select("title", "content", "category"))
    if model is not None:
        model.write().save(paths["model"])
        model = PipelineModel.load(paths["model"])
    (categorized(articles.where(~tagged).select("item_id", "title", "content"), model).select("item_id", "category")
     .write.mode("errorifexists").parquet(paths["categories"]))
    return paths


def categorize_untagged_articles(spark: SparkSession, root: str) -> DataFrame:
    """A top-level category for every article without text tags, learned from those with tags."""
    return spark.read.parquet(run_article_categories(spark, root, work_folder(spark, "categories"))["categories"])


def word_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Words of the segmented documents with their vectors, in 30 clusters."""
    return clustered_words(table(spark, root, "token_docs"))


def run_word_clusters(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the word and the cluster file, line by line in the same order, and the table they come from."""
    paths = {name: f"{out}/{name}" for name in ("words", "vector_words", "cluster_ids")}
    word_clusters(spark, root).write.mode("errorifexists").parquet(paths["words"])
    words = spark.read.parquet(paths["words"])
    for name, lines in (("vector_words", word_lines(words)), ("cluster_ids", cluster_lines(words))):
        write_text(lines, paths[name], value_col="line", sort_by=["line_no"])
    return paths
