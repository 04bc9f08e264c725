"""Spelling variants of labels and distinct borrowers per range of months, each against brute
force. Rows that are not read from the given tables are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.functions.parsing import NA_TOKENS
from loanbook.operators.groups import linked_groups
from loanbook.plans import labels, periods
from loanbook.schemas import FEEDS
from loanbook.session import new_run_folder
from loanbook.sources.feeds import read_feeds

from conftest import duck
from test_golden_case import make_feeds


def _alike(a: str, b: str) -> bool:
    if a == b:
        return True
    if min(len(a), len(b)) < 6 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        changed = [(x, y) for x, y in zip(a, b) if x != y]
        return len(changed) == 1 and all(c.isalpha() for c in changed[0])
    a, b = sorted((a, b), key=len)
    return any(b[i].isalpha() and b[:i] + b[i + 1:] == a for i in range(len(b)))


def _standard(counts: Counter) -> dict[str, str]:
    """Each label's standard label by comparing all labels with each other."""
    form = {label: re.sub(r"\s+", " ", label.lower()).strip() for label in counts}
    out = {}
    for start in counts:
        group, new = {start}, [start]
        while new:
            label = new.pop()
            near = {o for o in counts if o not in group and _alike(form[label], form[o])}
            group |= near
            new += near
        out[start] = min(group, key=lambda label: (-counts[label], label))
    return out


def _check(variants, feeds):
    rows = variants.collect()
    assert len({(r.column_name, r.label) for r in rows}) == len(rows)
    for feed, columns in labels.LABELS.items():
        table = feeds.get(feed).select(*columns).collect()
        for c in columns:
            counts = Counter(r[c] for r in table if r[c] is not None and r[c] not in NA_TOKENS)
            standard = _standard(counts)
            assert {r.label: (r.standard_label, r["rows"]) for r in rows if r.column_name == c} == {
                label: (standard[label], n) for label, n in counts.items()}, c


def test_made_up_variants_share_the_commonest_spelling(spark):
    occupations = ["Laborers", "laborers", "Laborers", " LABORERS ", "Laborrs", "Laborrs", "Labourers", "Labourerz", "Level 1", "Level 2",
                   "Cook", "Cool", "Core  staff", "Core staff", "Corestaff", "Core stafff", "", "NA", None, "Élèves", "élèvez", "Drivers", "Divers", "Dirvers"]
    feeds = make_feeds(spark, application=[(str(i), "F", "1", "0", "1", o, None, "Single") for i, o in enumerate(occupations)])
    variants = labels.label_variants(feeds).checkpoint()
    _check(variants, feeds)
    standard = {r.label: r.standard_label for r in variants.where("column_name = 'OCCUPATION_TYPE'").collect()}
    assert standard["Labourerz"] == "Laborers" and standard["Cool"] == "Cool" and standard["Level 2"] == "Level 2"
    replaced = labels.standardise_labels(feeds, variants).application.select("SK_ID_CURR", "OCCUPATION_TYPE").collect()
    assert {r[0]: r[1] for r in replaced} == {i: standard.get(o, o) for i, o in enumerate(occupations)}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_labels_of_the_feeds(spark, scale, request):
    folder = request.getfixturevalue(scale)
    _check(jobs.label_variants(spark, folder), read_feeds(spark, folder))


def test_feeds_without_rows_have_no_labels(spark):
    empty = make_feeds(spark).map(lambda _, feed: feed.where("false"))
    assert labels.label_variants(empty).isEmpty()


def test_linked_groups_of_chains_and_stars(spark):
    chance = random.Random(5)
    names = list(range(200))
    chance.shuffle(names)
    links = list(zip(names[:60], names[1:60])) + [(names[70], n) for n in names[71:120]] + [(names[150], names[150]), (names[150], None)]
    got = {r.value: r["first"] for r in linked_groups(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {n: min(group) for group in (names[:60], names[70:120]) for n in group}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_borrowers_in_any_range_of_months(spark, scale, request):
    folder = request.getfixturevalue(scale)
    got = {tuple(r)[:3]: r.borrowers for r in jobs.borrowers_in_any_period(spark, folder).collect()}
    con = duck(folder)
    seen = {f: con.execute(f"SELECT DISTINCT strftime(extracted_at, '%Y-%m'), SK_ID_CURR FROM {f}").fetchall() for f in FEEDS}
    months = sorted({m for rows in seen.values() for m, _ in rows})
    assert set(got) == {(f, a, b) for f in FEEDS for a in months for b in months if a <= b}
    for (feed, first, last), n in got.items():
        exact = len({b for m, b in seen[feed] if first <= m <= last and b is not None})
        assert abs(n - exact) <= 0.03 * exact, (feed, first, last)


def test_months_are_added_one_by_one_and_twice_without_change(spark, tiny):
    feeds = read_feeds(spark, tiny)
    whole, parts = new_run_folder(spark, "months"), new_run_folder(spark, "months")
    periods.store_months(feeds, whole)
    middle = feeds.bureau.agg(F.percentile_approx(F.unix_seconds("extracted_at"), 0.5)).first()[0]
    for part in ("<", ">=", ">="):
        periods.store_months(feeds.map(lambda _, f: f.where(f"unix_seconds(extracted_at) {part} {middle}")), parts)
    a, b = ({tuple(r)[:3]: r.borrowers for r in periods.borrowers_in_any_period(spark, f).collect()} for f in (whole, parts))
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) <= 0.01 * a[k] for k in a)
