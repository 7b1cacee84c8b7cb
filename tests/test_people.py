"""Score standing, linked accounts and the pseudonymised release, on invented rows and the stored tables."""

from __future__ import annotations

import os

import pytest

from builders import Tree, account_doc, report_doc, rows
from scorewise.operators.standing import counts_below
from scorewise.plans import job, people, release
from scorewise.sources.tables import load_tables


def test_standing_with_ties_and_lone_peers(spark):
    t = Tree()
    t.add("accounts/d/a.json", [account_doc("a", "STUDENT", "B")])
    t.add("accounts/d/b.json", [account_doc("b", "STUDENT", "B")])
    t.add("accounts/d/c.json", [account_doc("c", "RETIRED", "B")])
    for key, scores in {"a": ["100"], "b": ["300", "500"], "c": ["400"], "d": ["700"], "e": ["x"]}.items():
        t.add(f"reports/d/{key}/1.json", [report_doc(key, scores)])
    x = t.tables(spark)
    assert rows(people.score_standing(x.accounts, x.reports, x.landed_files)) == [
        ("a", 100.0, "STUDENT", 0.0, 0.0),
        ("b", 400.0, "STUDENT", 1 / 3, 1.0),
        ("c", 400.0, "RETIRED", 1 / 3, 0.0),
        ("d", 700.0, "N/D", 1.0, 0.0),
    ]


def test_counts_below_any_values(spark):
    values = [-3.5, -3.2, 0.0, 0.0, 0.5, 0.7, 12.0, 1e15, 1e300, 2e300, float("inf")]
    got = counts_below(spark.createDataFrame([(v,) for v in [*values, None]], "v double"), "v")
    assert {(r.v, r.below, r.total) for r in got.collect()} == {(v, sum(o < v for o in values), len(values)) for v in values}


def test_accounts_linked_through_others(spark):
    schema = "uuid string, source_path string, account struct<emails: array<struct<address: string, verified: boolean>>>"
    held = [("d", ["x@m"]), ("c", [" X@M ", "y@m"]), ("b", ["y@m", None]), ("a", [""]), ("e", None), ("f", ["", None]), ("e", []), (None, ["x@m"])]
    table = [(u, "accounts/d/u.json", (None if a is None else [(x, True) for x in a],)) for u, a in held]
    table.append(("g", "accounts/d/g.tmp", ([("x@m", True)],)))
    got = people.linked_accounts(spark.createDataFrame(table, schema))
    assert rows(got) == [("a", "a", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3), ("e", "e", 1), ("f", "f", 1)]


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_released_copies_give_the_same_insights(spark, data_dir, size):
    root = os.path.join(data_dir, size)
    expected, got = job.run_insights_job(spark, root).collect(), release.run_pseudonymised_release(spark, root).collect()
    uuid = 2
    assert expected[0].__fields__[uuid] == "user_uuid"

    def groups(found):
        by_user = {}
        for r in found:
            by_user.setdefault(r[uuid], []).append(repr((*r[:uuid], *r[uuid + 1:])))
        return sorted(sorted(x) for x in by_user.values())

    assert groups(got) == groups(expected)
    assert not {r[uuid] for r in got if r[uuid]} & {r[uuid] for r in expected}


def test_release_names_no_account(spark, data_dir, tmp_path):
    tables = load_tables(spark, os.path.join(data_dir, "odd"))
    release.write_release(tables, "made-up secret", str(tmp_path))
    copies = load_tables(spark, str(tmp_path))
    keys = {r.uuid for r in tables.accounts.select("uuid").distinct().collect() if r.uuid}
    for name in ("accounts", "reports", "landed_files"):
        before, after = getattr(tables, name), getattr(copies, name)
        assert after.count() == before.count() and after.schema.simpleString() == before.schema.simpleString()
        text = "\n".join(r[0] for r in after.selectExpr("to_json(struct(*))").collect())
        assert not [k for k in keys if k in text] and "@" not in text and "made-up secret" not in text
    again = release.pseudonymised(tables, "made-up secret")
    assert rows(again.reports.select("source_path")) == rows(copies.reports.select("source_path"))
    other = release.pseudonymised(tables, "another").accounts.where("uuid is not null").select("uuid")
    assert other.join(copies.accounts, "uuid").isEmpty()
    assert "made-up secret" not in again.accounts._jdf.queryExecution().toString()
