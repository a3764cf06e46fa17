"""Cascading deletes and key updates across related tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import isin_ignore_case
from tillhouse.loads import build, dashboard
from tillhouse.operators.edits import get_latest_records, union_tables
from tillhouse.operators.integrity import (
    IntegrityError,
    KeyConstraints,
    cascade_delete,
    cascade_update,
    count_violations,
    validate_constraints,
)
from tillhouse.operators.joins import materialize_for_join
from tillhouse.plans.customers import filter_valid_replacements
from tillhouse.plans.warehouse import TABLES, WAREHOUSE_KEYS, StoredWarehouse
from tillhouse.policy import Policy
from tillhouse.quality.keys import RAW_KEYS
from tillhouse.sources.raw import RawTables
from tillhouse.sources.store import Store, Update

CUSTOMER_KEYS = KeyConstraints(
    {"customers": "customer_id", "orders": "order_id"}, (("orders", "customers"),)
)


def delete_dimension_members(
    raw: RawTables, store: Store, categories: Sequence[str], customer_ids: Sequence[str]
) -> None:
    """Cascade-delete categories and customers; write the five POS tables and a `deleted` key log."""
    conditions = {
        "pos_categories": isin_ignore_case("category", categories),
        "pos_orders": F.col("customer_id").isin(list(customer_ids)),
    }
    remaining, deleted = cascade_delete(raw, RAW_KEYS, conditions)
    deletion_log = union_tables(
        keys.toDF("deleted_id").selectExpr(f"'{name}' AS table_name", "deleted_id")
        for name, keys in deleted.items()
    )
    store.replace(**remaining, deleted=deletion_log)


def replace_cards(orders: DataFrame, replacements: DataFrame, store: Store) -> None:
    """Write `orders` and `customers` with each customer id remapped to its latest replacement card."""
    orders = materialize_for_join(orders).withColumn(
        "previous_customer_id", F.col("customer_id")
    )
    tables = {"orders": orders, "customers": orders.select("customer_id").distinct()}
    with store.update() as update:
        update.replace_all(**_apply_card_replacements(tables, replacements))
        validate_constraints(update.read_all(tables), CUSTOMER_KEYS)


def apply_warehouse_changes(
    store: Store,
    deletions: Mapping[str, Sequence],
    replacements: DataFrame,
    key_changes: Mapping[str, Iterable[Sequence]],
) -> None:
    """Delete rows, merge replaced cards, rebuild the customer dimension, then update keys.

    `deletions` lists the keys to delete per table. `key_changes` lists (old, new) key pairs, where
    an old key of None means the minimum key. A change is applied only if the old key exists and the
    new one does not. Nothing is published if a primary key is violated or a foreign key's orphan
    count increases.
    """
    if unknown_tables := {*deletions, *key_changes} - set(TABLES):
        raise ValueError(
            f"the warehouse has no table {', '.join(sorted(unknown_tables))}"
        )
    with store.update() as update:
        before = StoredWarehouse(update)
        primary_keys = WAREHOUSE_KEYS.primary
        delete_conditions = {
            name: F.col(primary_keys[name]).isin(list(ids))
            for name, ids in deletions.items()
        }
        tables, _ = cascade_delete(before.tables(), WAREHOUSE_KEYS, delete_conditions)
        tables["customers"] = tables["customers"].select("customer_id")
        tables |= _apply_card_replacements(tables, replacements)
        customer_ids = tables.pop("customers")
        update.rewrite_all(**tables)

        remaining = StoredWarehouse(update)
        customer_orders = union_tables([customer_ids, remaining.orders])
        build.write_customers(
            update, customer_orders, remaining.trade_spend, remaining.policy
        )
        _apply_key_changes(update, key_changes, remaining.policy)

        baseline_violations = count_violations(before.tables(), WAREHOUSE_KEYS)
        baseline_counts = dict(
            baseline_violations.select("constraint_name", "violations").collect()
        )
        for constraint, violations in build.check_keys(update).items():
            if violations > baseline_counts[constraint]:
                raise IntegrityError(
                    f"the changes would leave new orphans under {constraint}"
                )
        if dashboard.TABLE in update.tables():
            dashboard.write_extract(StoredWarehouse(update), update)


def _apply_card_replacements(
    tables: Mapping[str, DataFrame], replacements: DataFrame
) -> dict:
    latest = get_latest_records(
        filter_valid_replacements(replacements), ["old_customer_id"], ["replacement_id"]
    )
    id_mapping = latest.select("old_customer_id", "new_customer_id")
    return cascade_update(tables, CUSTOMER_KEYS, "customers", id_mapping)


def _apply_key_changes(
    update: Update, key_changes: Mapping[str, Iterable[Sequence]], policy: Policy
) -> None:
    """Remap keys in every table that has them and in the stored policy. No row changes partition."""
    updated_tables, key_mappings = {}, {}
    for parent, pairs in key_changes.items():
        key = WAREHOUSE_KEYS.primary[parent]
        key_mappings[parent] = _get_valid_key_changes(
            update.read(parent), key, list(pairs)
        )
        remap_exprs = [
            F.when(F.col(key) == old, new) for old, new in key_mappings[parent].items()
        ]
        for name in (parent, *WAREHOUSE_KEYS.children_of(parent), build.TRADE_SPEND):
            df = updated_tables[name] if name in updated_tables else update.read(name)
            if remap_exprs and key in df.columns:
                updated_tables[name] = df.withColumn(key, F.coalesce(*remap_exprs, key))
    update.rewrite_all(**updated_tables)
    update.set_mark("policy", _remap_policy_keys(policy, key_mappings).to_json())


def _get_valid_key_changes(df: DataFrame, key: str, pairs: list[Sequence]) -> dict:
    is_requested = F.col(key).isin([value for pair in pairs for value in pair])
    min_key, existing_keys = df.select(
        F.min(key), F.collect_set(F.when(is_requested, F.col(key)))
    ).first()
    existing_keys = {min_key, *existing_keys} - {None}
    changes = {}
    for old, new in pairs:
        old = min_key if old is None else old
        if (
            old in existing_keys
            and new not in existing_keys
            and new not in changes.values()
        ):
            changes[old] = new
    return changes


def _remap_policy_keys(policy: Policy, key_mappings: Mapping[str, dict]) -> Policy:
    def remap_key(table: str, key):
        return key_mappings.get(table, {}).get(key, key)

    sites = [
        replace(site, location_id=remap_key("locations", site.location_id))
        for site in policy.sites
    ]
    exempt_products = [
        remap_key("products", product_id)
        for product_id in policy.wholesale_exempt_products
    ]
    return replace(
        policy,
        sites=tuple(sites),
        wholesale_exempt_products=tuple(exempt_products),
        placeholder_product_id=remap_key("products", policy.placeholder_product_id),
        placeholder_subcategory_id=remap_key(
            "subcategories", policy.placeholder_subcategory_id
        ),
        local_category_id=remap_key("categories", policy.local_category_id),
        house_accounts=tuple(
            remap_key("customers", customer_id) for customer_id in policy.house_accounts
        ),
    )
