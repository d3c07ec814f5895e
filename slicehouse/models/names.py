"""Predicting a product's category or sub-category from its name, by a vote of the name's terms.

A model is a table with a row for each term, which holds its votes for the labels it was seen with.
Names are scored by joining their terms to it, so neither the vocabulary nor the number of labels
has a limit. They are scored in blocks, each of which is sent the votes of its own terms once. The
many rows for each name, term and label are thus added up where they arise, and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicehouse.functions.dates import day_of
from slicehouse.functions.text import normalize_label
from slicehouse.models.selection import compare_models
from slicehouse.operators.lookup import lookup_join
from slicehouse.scratch import materialize
from slicehouse.session import compute_num_blocks, run_concurrently

# Votes are whole billionths, so that their sum is the same in any order.
VOTE_SCALE = 1e9
NAMES_PER_BLOCK = 25_000


def words(name: Column) -> Column:
    """The words, numbers and hyphenated codes of a name, and each of its other signs."""
    return F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}\p{N}-]+|\S"), 0)


def words_and_pairs(name: Column) -> Column:
    """The words of a name, and each two that follow each other."""
    pairs = F.regexp_extract_all(name, F.lit(r"(?<!\S)(?=(\S+\s+\S+))"), 1)
    return F.concat(words(name), pairs)


def letter_groups(name: Column) -> Column:
    """All runs of four characters in and around a name, most of which survive a typo."""
    padded = F.concat(F.lit(" "), name, F.lit("  "))
    return F.regexp_extract_all(padded, F.lit(r"(?s)(?=(.{4}))"), 1)


@dataclass(frozen=True)
class NameClassifier:
    """A way to cut names into terms, and how many sightings it takes for a term to be believed.

    A term votes for each label with the square of the label's share of its sightings. Words that go
    with every label thus say little, and so do codes that were seen only once or twice.
    """

    terms: Callable[[Column], Column]
    caution: float

    def predict(self, examples: DataFrame, names: DataFrame) -> DataFrame:
        """Learn `label` from `name`, and give each distinct one of `names` its likeliest label.

        Returns `name`, `predicted`, and as `confidence` its share of the votes. A name without any
        known term gets the commonest label, or null if there are no examples.
        """
        commonest = (
            examples.groupBy("label").count().orderBy(F.desc("count"), "label").first()
        )
        label = F.lit(commonest and commonest.label).cast(
            examples.schema["label"].dataType
        )
        blank = F.array(
            F.struct(label.alias("label"), F.lit(0).cast("bigint").alias("votes"))
        )
        candidates = (
            self._with_ballots(
                names.select("name"), materialize(self._ballots(examples))
            )
            .select("block", "name", F.inline(F.coalesce("ballot", blank)))
            .groupBy("block", "name", "label")
            .agg(F.sum("votes").alias("votes"))
        )
        winners = candidates.groupBy("block", "name").agg(
            F.min(F.struct(-F.col("votes"), "label"))["label"].alias("predicted"),
            (F.max("votes") / F.greatest(F.sum("votes"), F.lit(1))).alias("confidence"),
        )
        return winners.drop("block")

    def _ballots(self, examples: DataFrame) -> DataFrame:
        """The model: each `term` with its `ballot`, an array of the `votes` for each `label`."""
        seen = self._with_terms(examples).groupBy("term", "label").count()
        total = F.sum("count").over(Window.partitionBy("term"))
        share = F.col("count") / (total + self.caution)
        return (
            seen.withColumn("votes", F.ceil(share**2 * VOTE_SCALE))
            .groupBy("term")
            .agg(
                F.sort_array(F.collect_list(F.struct("label", "votes"))).alias("ballot")
            )
        )

    def _with_ballots(self, names: DataFrame, ballots: DataFrame) -> DataFrame:
        """Each distinct `name` with the `ballot` of each of its terms, and a task for each `block`.

        An unknown term has a null ballot, and so has a name without terms.
        """
        blocks = compute_num_blocks(names.sparkSession, names.count(), NAMES_PER_BLOCK)
        placed = names.distinct().withColumn("block", F.pmod(F.hash("name"), blocks))
        wanted = (
            self._with_terms(placed.repartitionById(blocks, "block"))
            .drop("name")
            .distinct()
        )
        # Stored ballots compress so well that a large model could look fit to broadcast.
        sent = wanted.join(ballots.hint("merge"), "term")
        together = placed.unionByName(sent, allowMissingColumns=True)

        is_name = F.isnull("ballot")
        terms = F.when(is_name, F.array_distinct(self.terms(F.col("name"))))
        of_term = F.first("ballot", ignorenulls=True).over(
            Window.partitionBy("term", "block")
        )
        return (
            together.repartitionById(blocks, "block")
            .withColumn("is_name", is_name)
            .withColumn("term", F.explode_outer(terms.otherwise(F.array("term"))))
            .withColumn("ballot", of_term)
            .filter("is_name")
        )

    def _with_terms(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "term", F.explode(F.array_distinct(self.terms(F.col("name"))))
        )


CANDIDATE_MODELS = {
    "A": NameClassifier(words, caution=3.0),
    "B": NameClassifier(words_and_pairs, caution=6.0),
    "C": NameClassifier(letter_groups, caution=3.0),
}
CATEGORY_CLASSIFIER = CANDIDATE_MODELS["A"]


def predict_categories(products: DataFrame, test_from: date) -> DataFrame:
    """Predict every named product's category, learning from those created before `test_from`."""
    label = F.nullif(normalize_label("category"), F.lit(""))
    split = (
        F.when(F.isnull(label), "unlabelled")
        .when(day_of("created_dt") < test_from, "train")
        .otherwise("test")
    )
    rows = products.filter(F.isnotnull("name")).select(
        "id", split.alias("split"), label.alias("label"), _casefold_name()
    )
    predictions = CATEGORY_CLASSIFIER.predict(
        rows.filter(F.col("split") == "train"), rows
    )
    return lookup_join(rows, materialize(predictions), "name").drop("name")


def compare_sub_category_models(products: DataFrame, test_from: date) -> DataFrame:
    """Train the candidates on products created before `test_from`, and score them on the others."""
    labelled = products.dropna(subset=["name", "sub_category"])
    is_example = (day_of("created_dt") < test_from).eqNullSafe(True)
    examples, held_out = (
        labelled.filter(part).select(
            "id", F.col("sub_category").alias("label"), _casefold_name()
        )
        for part in (is_example, ~is_example)
    )

    def predict(model: str) -> DataFrame:
        predictions = CANDIDATE_MODELS[model].predict(examples, held_out)
        return materialize(predictions.select("name", F.col("predicted").alias(model)))

    tested = held_out
    for predictions in run_concurrently(
        products.sparkSession, predict, CANDIDATE_MODELS
    ):
        tested = lookup_join(tested, predictions, "name", keys_like=held_out)
    return compare_models(materialize(tested.drop("name")), list(CANDIDATE_MODELS))


def _casefold_name() -> Column:
    """Going through upper case first makes ß equal to SS."""
    return F.lower(F.upper("name")).alias("name")
