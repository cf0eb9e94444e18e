"""Chains of links and groups by shared traits against plain versions; customers matched across systems."""

from __future__ import annotations

import random

from strata.operators.linking import chain_ends, trait_groups
from strata.plans.xref import build_xref


def end_of(links: dict, member):
    path = [member]
    while (target := links.get(path[-1])) is not None and target not in path:
        path.append(target)
    return path[-1] if target is None else min(path[path.index(target):])


def test_chain_ends(spark):
    draw = random.Random(4)
    shapes = [{i: draw.choice([None, *range(70)]) for i in range(60)},  # circles, trees and unlisted targets
              {i: i + 1 for i in range(40)}, {i: i - 1 for i in range(1, 40)}, {**{i: (i + 1) % 9 for i in range(9)}, 20: 3, 21: 20, 30: 30}]
    for links in shapes:
        made = spark.createDataFrame(list(links.items()), "id int, target int")
        got = {row.member: row.end for row in chain_ends(made, "id", "target").collect()}
        members = links.keys() | {target for target in links.values() if target is not None}
        assert got == {member: end_of(links, member) for member in members}
    assert chain_ends(spark.createDataFrame([], "id int, target int"), "id", "target").count() == 0


def test_trait_groups(spark):
    draw = random.Random(5)
    pairs = [(draw.randrange(80), f"t{draw.randrange(70)}") for _ in range(110)] + [(i, f"chain{i // 2 * 2 + d}") for i in range(100, 140) for d in (0, i % 2 * 2)]
    pairs += [(i, "hot") for i in range(200, 400)] + pairs[:5]
    root = {member: member for member, _ in pairs}
    while True:
        low = {}
        for member, trait in pairs:
            low[trait] = min(low.get(trait, member), root[member])
        after = {member: min(low[trait] for other, trait in pairs if other == member) for member in root}
        if after == root:
            break
        root = after
    alone = {member for member in root if not any(o != member and t in {t for m, t in pairs if m == member} for o, t in pairs)}
    got = {row.member: row.root for row in trait_groups(spark.createDataFrame(pairs, "member int, trait string")).collect()}
    assert got == {member: smallest for member, smallest in root.items() if member not in alone}


def test_customers_of_several_systems(spark):
    """Made-up customers: matched by phone, by name and place, through each other, or not at all."""
    rows = [("1#A", "A", "(555) 010-1", "9001", "Toy Shop"), ("2#B", "B", "5550101", "9002", "Other"), ("3#B", "B", None, "9002", "  OTHER "),
            ("4#C", "C", "n/a", "9001", " "), ("5#C", "C", "", "9001", None), ("6#C", "C", None, None, "Toy Shop"), ("7#A", "A", None, "9003", "Two  Words"),
            ("10#A", "A", None, "9003", "two words"), ("10#A", "A", None, "9003", "two words"), ("8#A", "A", None, "9003", "twó words")]
    got = build_xref(spark.createDataFrame(rows, "customer_uid string, source_uid string, phone_number string, delivery_postal_code string, customer_name string"))
    assert {row.customer_uid: row.master_customer_uid for row in got.collect()} == {
        "1#A": "1#A", "2#B": "1#A", "3#B": "1#A", "4#C": "4#C", "5#C": "5#C", "6#C": "6#C", "7#A": "10#A", "10#A": "10#A", "8#A": "8#A"}
    assert got.count() == 9
