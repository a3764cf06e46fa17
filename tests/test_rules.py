from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import get_physical_plan, rows, write_tables
from tillhouse.plans.catalog import Catalog
from tillhouse.plans.rules import flag_products
from tillhouse.policy import Policy, Site
from tillhouse.sources.raw import RawTables

LOWEST, HIGHEST = -(2**63), 2**63 - 1
NAMES = {
    LOWEST: "Ab",
    -1: "",
    0: None,
    15: "x 5%_",
    16: "NØRD",
    17: "rye",
    999: "🌾y",
    HIGHEST: "cab",
}


@pytest.mark.parametrize("max_inline", [100, 0], ids=["inline", "joined"])
@pytest.mark.parametrize(
    "conditions, expected",
    [
        ([("PANTRY",), (None, 2)], {15, 16}),
        (
            [(None, None, "aB"), (None, None, "nørd"), (None, None, "🌾")],
            {LOWEST, 16, 999, HIGHEST},
        ),
        ([(None, None, "%_"), (None, None, "r_e"), (None, None, "ryes")], {15}),
        ([(None, None, "")], set(NAMES) - {0}),
        ([(None, None, None, -1, 16), (None, None, None, 999, 17)], {-1, 0, 15, 16}),
        (
            [(None, None, None, 17, None), (None, None, None, 18, HIGHEST)],
            {999, HIGHEST},
        ),
        ([(None, None, None, LOWEST, HIGHEST)], set(NAMES)),
    ],
)
def test_inline_and_joined_rules_are_equivalent(
    spark, tmp_path, conditions, expected, max_inline
):
    input_dir = write_tables(
        tmp_path,
        pos_categories=[(1, "Pantry")],
        pos_subcategories=[(1, "Flour", 1)],
        pos_products=[
            (key, name, None, {15: 1, 16: 2}.get(key)) for key, name in NAMES.items()
        ],
        product_rules=[
            (rule_id, "each", *rule) for rule_id, rule in enumerate(conditions)
        ]
        + [(99, "local", None, None, "r")],
    )
    raw = RawTables(spark, input_dir)
    flagged = flag_products(
        Catalog(raw).imported, raw["product_rules"], "each", max_inline
    )
    assert rows(flagged.select("product_id", "matches_each")) == [
        (k, k in expected) for k in NAMES
    ]
    assert "NestedLoop" not in get_physical_plan(flagged)


def test_policy_json_round_trip():
    policy = Policy(wholesale_threshold=Decimal("80.10"), house_accounts=("007",))
    assert Policy.from_json(policy.to_json()) == policy


def test_invalid_policy_is_rejected():
    with pytest.raises(ValueError, match="order"):
        Policy(sites=(Site(1, "Open", 10), Site(2, "Left", 10, date(2020, 1, 1))))
    with pytest.raises(TypeError, match="wholesale_treshold"):
        Policy.from_json('{"wholesale_treshold": 5}')
