"""Predict a product's subcategory from its name.

The model is a decision list (Yarowsky, 1994): each unigram and bigram feature predicts the
subcategory in which it occurs most, and a product is classified by its most reliable feature.
The model consists only of counts, so a product's own label can be subtracted exactly. This gives
leave-one-out predictions that expose miscategorized products without retraining for each fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup, materialize_for_join
from tillhouse.operators.ranking import top_per_group
from tillhouse.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Added to each feature's product count, so that rare features do not get full confidence.
SMOOTHING = 2


def suggest_subcategories(products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Return each named product's current subcategory, if it exists, and a suggested one."""
    valid_labels = subcategories.selectExpr("subcategory_id", "subcategory_id AS label")
    named_products = products.filter("product_name IS NOT NULL")
    features = materialize(
        _extract_name_features(
            lookup(named_products, valid_labels, "subcategory_id", "product_id")
        )
    )

    # With one product left out, a feature's most frequent label is still one of its top two.
    labelled = features.filter("label IS NOT NULL")
    label_counts = labelled.groupBy("clue", "label").agg(F.expr("count(*) AS votes"))
    model = (
        top_per_group(label_counts, ["clue"], [F.desc("votes"), "label"], 2)
        .groupBy("clue")
        .agg(F.expr("collect_list(struct(label AS candidate, votes)) AS candidates"))
        .join(labelled.groupBy("clue").agg(F.expr("count(*) AS seen")), "clue")
    )
    leave_one_out_scores = (
        lookup(features, materialize_for_join(model), "clue", "product_id")
        .selectExpr("product_id", "label", "clue", "seen", "inline_outer(candidates)")
        .selectExpr(
            "*",
            f"""nullifzero(votes - int(label <=> candidate))
                / (seen - int(label IS NOT NULL) + {SMOOTHING}) AS reliability""",
        )
    )
    sort_key = "nvl2(reliability, struct(clue = '', -reliability, candidate, reliability), NULL)"
    predictions = leave_one_out_scores.groupBy("product_id", "label").agg(
        F.expr(f"min({sort_key}) AS best")
    )
    return predictions.selectExpr(
        "product_id",
        "label AS subcategory_id",
        "best.candidate AS suggested_subcategory_id",
        "best.reliability AS confidence",
    )


def _extract_name_features(products: DataFrame) -> DataFrame:
    """Extract each name's distinct unigrams and bigrams, plus a shared empty fallback feature."""
    tokens = F.regexp_extract_all(
        F.lower(F.upper("product_name")), F.lit(WORD_PATTERN), 0
    )
    bigrams_expr = (
        "transform(words, (word, place) -> word || ' ' || get(words, place + 1))"
    )
    features_expr = (
        f"array_distinct(array_compact(concat(array(''), words, {bigrams_expr})))"
    )
    return products.withColumn("words", tokens).selectExpr(
        "product_id", "label", f"explode({features_expr}) AS clue"
    )
