"""Give products without a class the class they most likely belong to.

Each word of a classified product votes for the classes whose products carry
it more often than all products do. A vote counts by how much its word tells
apart: the name of a kind of furniture decides, a word of every description
hardly counts, whatever share of the catalog one class holds. Counts are
grouped by word and class before they are shuffled, and only pairs that occur
are kept.

Classes that differ only in case are one, written in their most frequent
spelling, ties by the smallest string.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import build_search_text, is_blank, tokens
from shelfrank.session import broadcast_if_small, cut_lineage

#: A word's shares of the classes are drawn to zero as if it had been on this many products without a class.
PRIOR_PRODUCTS = 5.0
TEXT_FIELDS = ["product_name", "category_hierarchy", "product_description", "product_features"]
#: One of this many products is hidden when accuracy is measured.
HIDDEN_SHARE = 10


@dataclass
class ClassModel:
    """``votes(word, class_key, vote)`` and ``classes(class_key, product_class, share)``.

    The vote without a class is what a word takes from every class, in
    proportion to the class's share of the catalog.
    """

    votes: DataFrame
    classes: DataFrame


def _marked(place: str, words: Column) -> Column:
    return F.transform(words, lambda word: F.concat(F.lit(f"{place}:"), word))


def words_of() -> Column:
    """Distinct words of a product, marked with where they stand; levels of the hierarchy count as a whole too."""
    levels = F.transform(F.split(F.lower(F.coalesce("category_hierarchy", F.lit(""))), "/"), lambda level: F.trim(level))
    words = F.concat(_marked("level", levels), _marked("name", tokens("product_name")), _marked("hierarchy", tokens("category_hierarchy")),
                     _marked("text", tokens("product_description")), _marked("text", tokens("product_features")))
    return F.array_remove(F.array_distinct(words), "level:")


def learn(products: DataFrame) -> ClassModel:
    """The model of prepared products (one row per id); those without a class teach nothing."""
    known = products.where(~is_blank("product_class")).withColumn("class_key", F.lower("product_class"))
    spellings = known.groupBy("class_key", "product_class").agg(F.count(F.lit(1)).alias("n"))
    classes = cut_lineage(spellings.groupBy("class_key").agg(
        F.min_by("product_class", F.struct(-F.col("n"), "product_class")).alias("product_class"), F.sum("n").alias("n")))
    total = classes.agg(F.sum("n")).first()[0] or 1
    classes = classes.select("class_key", "product_class", (F.col("n") / total).alias("share"))
    even = classes.agg(F.sum(F.col("share") * F.col("share"))).first()[0] or 0.0

    counts = cut_lineage(known.select("class_key", F.explode(words_of()).alias("word"))
                         .groupBy("word", "class_key").agg(F.count(F.lit(1)).cast("double").alias("n")))
    seen = F.col("seen") + PRIOR_PRODUCTS
    # Squared distance between a word's shares of the classes and those of the catalog.
    apart = (F.col("squares") - 2 * F.col("seen") * F.col("expected") + F.col("seen") * F.col("seen") * even) / (seen * seen)
    words = counts.join(broadcast_if_small(classes.select("class_key", "share")), "class_key").groupBy("word").agg(
        F.sum("n").alias("seen"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("n") * F.col("share")).alias("expected"))
    words = words.select("word", (apart / seen).alias("weight"), "seen")
    for_classes = counts.join(words, "word").select("word", "class_key", (F.col("n") * F.col("weight")).alias("vote"))
    from_all = words.select("word", F.lit(None).cast("string").alias("class_key"), (F.col("seen") * F.col("weight")).alias("vote"))
    return ClassModel(cut_lineage(for_classes.unionByName(from_all)), classes)


def predict(products: DataFrame, model: ClassModel) -> DataFrame:
    """``product_id, product_class`` of every given product, whatever class it has.

    A product without any text gets null, as do all where no class was
    learned. One whose words are all new gets the largest class.
    """
    has_text = ~is_blank(F.concat(*[F.coalesce(c, F.lit("")) for c in TEXT_FIELDS]))
    given = products.select("product_id", has_text.alias("has_text"), words_of().alias("words"))
    voted = given.select("product_id", F.explode("words").alias("word")).join(broadcast_if_small(model.votes), "word")
    sums = voted.groupBy("product_id", "class_key").agg(F.sum("vote").alias("votes"))
    taken = sums.where("class_key is null").select("product_id", F.col("votes").alias("taken"))
    scores = sums.join(taken, "product_id").join(broadcast_if_small(model.classes), "class_key").select(
        "product_id", "product_class", F.round(F.col("votes") - F.col("share") * F.col("taken"), 9).alias("score"))
    best = scores.groupBy("product_id").agg(F.min_by("product_class", F.struct(-F.col("score"), "product_class")).alias("best"))
    largest = model.classes.agg(F.min_by("product_class", F.struct(-F.col("share"), "product_class"))).first()[0]
    return given.join(best, "product_id", "left").select(
        "product_id", F.when(F.col("has_text"), F.coalesce("best", F.lit(largest).cast("string"))).alias("product_class"))


def fill_classes(products: DataFrame, filled: DataFrame) -> DataFrame:
    """The catalog with the ``filled`` classes in it and in its search text, and ``class_filled`` where one was."""
    given = F.coalesce("found_class", "product_class")
    out = products.join(filled.select("product_id", F.col("product_class").alias("found_class")), "product_id", "left")
    text = build_search_text("product_name", given, "category_hierarchy", "product_description", "product_features")
    return out.withColumn("search_text", text).withColumn("class_filled", F.col("found_class").isNotNull()) \
        .withColumn("product_class", given).drop("found_class")


def hidden_accuracy(products: DataFrame, salt: int = 0) -> DataFrame:
    """Accuracy on classified products whose class the model didn't see, per class.

    ``class_key, learned_from, hidden, right``: products of the class that the
    model saw, those hidden from it, and how many of them got their class back.
    """
    known = products.where(~is_blank("product_class"))
    hidden = F.pmod(F.xxhash64("product_id", F.lit(salt)), F.lit(HIDDEN_SHARE)) == 0
    found = predict(known.where(hidden), learn(known.where(~hidden))).withColumnRenamed("product_class", "found_class")
    judged = known.select("product_id", F.lower("product_class").alias("class_key"), hidden.alias("is_hidden")).join(found, "product_id", "left")
    return judged.groupBy("class_key").agg(
        F.count_if(~F.col("is_hidden")).alias("learned_from"), F.count_if("is_hidden").alias("hidden"),
        F.count_if(F.col("is_hidden") & (F.lower("found_class") == F.col("class_key"))).alias("right"))
