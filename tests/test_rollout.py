"""Moves between plans and the order of site upgrades. Messages, cells and usage are made up for the tests."""

from __future__ import annotations

import datetime
import json

import pytest

from tests.conftest import tables
from tests.helpers import  staging_table
from wavelake.operators.rollout import cells_with_technology, site_upgrade_plan, usage_per_cell
from wavelake.plans import table_jobs
from wavelake.schemas import CELL_SITE_COLUMNS

DAY = datetime.date(2026, 6, 1)
OFFERS = '''ofr_id|line_type|start_date|end_date
4|4g|2025-01-01|9999-12-31
5|5G|2025-01-01|9999-12-31
6|5g|2025-01-01|9999-12-31
7|?|2025-01-01|9999-12-31'''


def greedy(seen: dict, modern: set, sites: int) -> list[tuple]:
    """Site by site over plain sets: ``seen`` maps a site to its subscribers."""
    covered, plan = set(modern), []
    while len(plan) < sites:
        gains = sorted((-len(who - covered), site) for site, who in seen.items() if who - covered)
        if not gains:
            break
        covered |= seen[gains[0][1]]
        plan.append((len(plan) + 1, gains[0][1], -gains[0][0], len(covered)))
    return plan


@pytest.mark.parametrize("table_set", ["odd", "sf0.001", "sf0.01"])
def test_site_upgrades_equal_a_greedy_choice_over_sets(spark, table_set):
    classified = table_jobs._classified(spark, tables(table_set))
    catalogue = table_jobs.staging(spark, tables(table_set)).cell_site
    cells = {c.id: c for c in cells_with_technology(catalogue, "2026-06-01").collect()}
    seen, modern = {}, set()
    for u in usage_per_cell(classified).collect():
        cell = cells.get(u.cell_id)
        if cell is None or u.servedimsi is None:
            continue
        if cell.is_5g:
            modern.add(u.servedimsi)
        if cell.site is not None:
            seen.setdefault(cell.site, set()).add(u.servedimsi)
    for sites in (3, 1000 if table_set != "sf0.01" else 8):
        got = site_upgrade_plan(classified, catalogue, "2026-06-01", sites).collect()
        assert [tuple(r) for r in got] == greedy(seen, modern, sites)


def test_ties_and_cells_without_a_site(spark):
    catalogue = staging_table(spark, CELL_SITE_COLUMNS, """id|cell_site_id|technologie|start_date|end_date
a|B|4G|2025-01-01|9999-12-31
b|A|4G|2025-01-01|9999-12-31
c|?|4G|2025-01-01|9999-12-31
d|D|4G|2025-01-01|9999-12-31
d|C|5G|2025-01-01|9999-12-31""")
    classified = spark.createDataFrame(
        [("accepted", c, s, 1) for c, s in ["a1", "a1", "b2", "c3", "d4", "x5"]] + [("header", "a", "6", 1)],
        "reason string, cell_id string, servedimsi string, volume bigint")
    plan = site_upgrade_plan(classified, catalogue, "2026-06-01")
    assert [tuple(r) for r in plan.collect()] == [(1, "A", 1, 2), (2, "B", 1, 3)]
    assert site_upgrade_plan(classified.filter("false"), catalogue, "2026-06-01").isEmpty()
