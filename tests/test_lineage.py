"""Test product links and brand renames on longer chains than the sample tables contain."""

import random
from math import nan

from shelfline.operators.graph import connected_components, resolve_chain_ends
from shelfline.products import lineage
from shelfline.sources.parquet import create_report_df
from tests.support.compare import assert_same_rows
from tests.support.tables import T0, T1, T2, make_df, raw_row, version


def test_long_chain_and_large_star_each_form_one_component(spark, small_tasks):
    chain = random.Random(1).sample(range(600), 600)
    star = [(2000, leaf) for leaf in range(1000, 1300)]
    edges_df = create_report_df(
        spark,
        [*zip(chain, chain[1:], strict=False), *star, (-5, -6), (-6, -5)],
        "a bigint, b bigint",
    )
    components_df = (
        connected_components(edges_df).groupBy("group_id", "group_size").count()
    )
    assert_same_rows(components_df, [(0, 600, 600), (1000, 301, 301), (-6, 2, 2)])


def test_products_link_only_on_valid_identifiers_of_same_type(spark):
    identifiers = {
        1: (5, 0),
        2: (5, 7),
        3: (None, 7),
        4: (7, 0),
        5: (nan, -1),
        6: (nan, -1),
        None: (5, 9),
        7: (None, 9),
    }
    raw_df = make_df(
        spark,
        "raw_loads",
        [
            raw_row(product_id, sku=sku, gtin13=gtin)
            for product_id, (sku, gtin) in identifiers.items()
        ],
    )
    singletons = [(product_id, product_id, 1) for product_id in (4, 5, 6, 7)]
    assert_same_rows(
        lineage.build_identity_groups(raw_df),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), *singletons],
    )


def test_chains_resolve_to_terminal_node_unless_they_reach_a_cycle(spark):
    chain = [(node, node + 1) for node in range(70)] + [(70, None)]
    cycle_with_tail = [(100, 101), (101, 102), (102, 103), (103, 101)]
    resolved_df = resolve_chain_ends(
        create_report_df(spark, chain + cycle_with_tail, "node int, successor int")
    )
    assert_same_rows(
        resolved_df,
        [(node, 70, 70 - node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycle_with_tail],
    )


def test_brand_rename_requires_majority_of_products(spark):
    def make_history(product_id, *brands):
        end_times = [T1, T2][: len(brands) - 1] + [None]
        intervals = zip(brands, [T0, T1, T2], end_times, strict=False)
        return [
            version(product_id, brand=brand, valid_from=start, valid_to=end)
            for brand, start, end in intervals
        ]

    rows = (
        make_history(1, "A", "B", "C")
        + make_history(2, "Half", "C")
        + make_history(3, "Half")
        + make_history(4, "X", "Y", "X")
    )
    assert_same_rows(
        lineage.resolve_final_brands(make_df(spark, "dim_products", rows)),
        [
            ("A", "C", 2, False),
            ("B", "C", 1, False),
            ("C", "C", 0, False),
            ("Half", "Half", 0, False),
            ("X", None, None, True),
            ("Y", None, None, True),
        ],
    )
