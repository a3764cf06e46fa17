"""Match products against the store's `product_rules`.

A rule matches a product if any of its conditions is met: category name, subcategory, product
name substring, or product id range. String comparisons are case-insensitive, and a condition
with a null on either side never matches.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

# Up to this many rules are inlined as one expression to avoid a shuffle. Larger sets use a join.
MAX_INLINE_RULES = 100

# Length of the name fragment prefix used as a join key.
FRAGMENT_KEY_LENGTH = 3
# Bit shifts for bucketing ids. A range uses the smallest shift at which it spans at most two buckets.
RANGE_SHIFTS = (*range(1, 63, 4), 63)


def flag_products(
    products: DataFrame, rules: DataFrame, flag: str, max_inline: int = MAX_INLINE_RULES
) -> DataFrame:
    """Add a non-null `matches_<flag>` column. `products` must include the imported category name."""
    flag_col = f"matches_{flag}"
    conditions = rules.filter(F.col("flag") == flag).selectExpr(
        "lower(category) AS rule_category",
        "subcategory_id AS rule_subcategory",
        "lower(name_text) AS fragment",
        "first_product_id AS first_id",
        "last_product_id AS last_id",
    )
    collected_rules = conditions.take(max_inline + 1)
    if len(collected_rules) <= max_inline:
        return products.withColumn(flag_col, _matches_any_rule(collected_rules))
    matched = _match_by_join(products, conditions).withColumn(flag_col, F.lit(True))
    return products.join(matched, "product_id", "left").fillna({flag_col: False})


def _matches_any_rule(rules: list[Row]) -> Column:
    def get_distinct_values(*fields: str) -> list[tuple]:
        values = {tuple(rule[field] for field in fields) for rule in rules}
        return sorted(value for value in values if None not in value)

    id_predicates = [
        f"subcategory_id = {key}" for (key,) in get_distinct_values("rule_subcategory")
    ]
    id_predicates += [
        f"product_id BETWEEN {low} AND {high}"
        for low, high in get_distinct_values("first_id", "last_id")
    ]
    predicates = [
        F.expr(" OR ".join(id_predicates) or "false"),
        F.lower("category").isin(
            [name for (name,) in get_distinct_values("rule_category")]
        ),
        *[
            F.lower("product_name").contains(text)
            for (text,) in get_distinct_values("fragment")
        ],
    ]
    return reduce(or_, predicates).eqNullSafe(True)


def _match_by_join(products: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return matching product ids, comparing only products and rules that share a join key.

    Product keys cover only the prefix lengths and bit shifts used by the rules. Hot keys are salted.
    """
    range_shift = f"""get(filter(array{RANGE_SHIFTS},
        shift -> shiftright(last_id, shift) <= shiftright(first_id, shift) + 1), 0)"""
    rule_keys = """array_compact(array(
        'category ' || rule_category, 'subcategory ' || rule_subcategory,
        'ids ' || shift || ' ' || shiftright(first_id, shift),
        'ids ' || shift || ' ' || shiftright(last_id, shift),
        'name ' || opening))"""
    prefix = f"left(fragment, {FRAGMENT_KEY_LENGTH}) AS opening"
    rules = conditions.distinct().selectExpr("*", f"{range_shift} AS shift", prefix)
    keyed_rules = materialize(
        rules.selectExpr("*", f"explode(array_distinct({rule_keys})) AS key")
    )

    key_params = keyed_rules.selectExpr(
        "collect_set(shift)", "collect_set(length(opening))"
    ).first()
    shifts, prefix_lengths = (
        f"CAST(array({', '.join(map(str, values))}) AS array<int>)"
        for values in key_params
    )
    product_keys = f"""concat(
        array_compact(array('category ' || lower(category), 'subcategory ' || subcategory_id)),
        transform({shifts}, shift -> 'ids ' || shift || ' ' || shiftright(product_id, shift)),
        array_distinct(flatten(transform(sequence(1, zeroifnull(length(name)) + 1), start ->
            transform({prefix_lengths}, size -> 'name ' || substr(name, start, size))))))"""
    keyed_products = products.selectExpr(
        "product_id", "subcategory_id", "category", "lower(product_name) AS name"
    ).selectExpr("*", f"explode({product_keys}) AS key")
    match_condition = """lower(category) = rule_category OR subcategory_id = rule_subcategory
        OR contains(name, fragment) OR product_id BETWEEN first_id AND last_id"""
    candidates = lookup(keyed_products, keyed_rules, "key", "product_id", "inner")
    return candidates.filter(match_condition).select("product_id").distinct()
