"""Documents under the source's field names, lists at any level of the score path, and empty files.

All documents are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest

from builders import rows
from scorewise.plans import job
from scorewise.plans.reports import latest_report_files
from scorewise.sources.documents import parse_accounts, parse_reports
from scorewise.sources.json_tree import list_landed_files, read_latest_reports, read_reports
from scorewise.sources.store import open_store


def source_report(uuid, block, accounts="3", balance="10.5") -> str:
    bank = {"Total_number_of_Bank_Active_accounts_": accounts, "Total_outstanding_balance_on_Bank_active_accounts": balance, "More": 1}
    return json.dumps({"report": {"Summary": {"Payment_Profiles": {"CPA": {"Bank": bank}}}, "ScoreBlock": block}, "user-uuid": uuid})


def own_report(uuid, delphi, accounts="3", balance="10.5") -> str:
    bank = {"total_number_of_bank_active_accounts": accounts, "total_outstanding_balance_on_bank_active_accounts": balance}
    return json.dumps({"user_uuid": uuid, "report": {"score_block": {"delphi": delphi}, "summary": {"payment_profiles": {"cpa": {"bank": bank}}}}})


def parsed(spark, parse, *texts) -> list[dict]:
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, value string")
    return [{k: v for k, v in r.asDict(recursive=True).items() if k != "n"} for r in parse(lines).orderBy("n").collect()]


def test_both_namings_give_equal_reports(spark):
    scores = [[" 5.10 ", "x"], [None], [], None, ["7"]]
    source = [source_report("a", {"Delphi": s and [{"Score": x} for x in s]}) for s in scores]
    own = [own_report("a", s and [{"score": x} for x in s]) for s in scores]
    found = parsed(spark, parse_reports, *source, *own)
    assert found[: len(scores)] == found[len(scores) :]
    assert [r["report"]["score_block"]["delphi"] for r in found[:3]] == [[{"score": " 5.10 "}, {"score": "x"}], [{"score": None}], []]
    assert found[0]["user_uuid"] == "a" and found[0]["corrupt_record"] is None


@pytest.mark.parametrize("block", [{"Delphi": [{"Score": "5"}, {"Score": 7}]}, {"Delphi": {"Score": ["5", 7]}}, [{"Delphi": {"Score": "5"}}, {"Other": 1}, {"Delphi": {"Score": 7}}]])
def test_any_level_of_the_score_path_may_be_the_list(spark, block):
    (found,) = parsed(spark, parse_reports, source_report("a", block))
    assert found["report"]["score_block"]["delphi"] == [{"score": "5"}, {"score": "7"}]


def test_both_namings_give_equal_accounts(spark):
    source = '{"accountId": 7, "uuid": "a", "account": {"user": {"bankName": "B", "employmentStatus": null, "id": 3}, "legacy": {"blob": "{\\"x\\": 1}"}}}'
    own = '{"account_id": 7, "uuid": "a", "account": {"user": {"bank_name": "B", "employment_status": null, "id": 3}}}'
    first, second, third = parsed(spark, parse_accounts, source, own, '{"uuid": "a", "accountId": ')
    assert first == second and first["account"]["user"]["bank_name"] == "B" and first["account_id"] == 7
    assert third["uuid"] is None and third["corrupt_record"]


@pytest.fixture
def tree(tmp_path) -> dict[str, str]:
    files = {
        "reports/2019-01-01/a/1.json": source_report("a", {"Delphi": [{"Score": "120"}]}),
        "reports/2019-01-02/a/2.json": "",
        "reports/2019-01-01/b/9.json": source_report("b", {"Delphi": [{"Score": "20"}]}),
        "reports/2019-01-02/b/10.json": source_report("b", {"Delphi": [{"Score": "80"}]}) + "\n\n{\"user-uuid\": \"b\", ",
        "reports/2019-01-02/b/.10.json.crc": "x",
        "reports/top.json": source_report("t", None),
        "accounts/2019-01-01/a.json": '{"uuid": "a", "account": {"user": {"employmentStatus": "STUDENT", "bankName": "B"}}}',
        "accounts/2019-01-01/b.json": '{"uuid": "b", "account": {"user": {"bankName": "C"}}}',
    }
    for path, text in files.items():
        os.makedirs(os.path.dirname(tmp_path / path), exist_ok=True)
        (tmp_path / path).write_text(text)
    return {"files": files, "root": str(tmp_path)}


def test_empty_and_hidden_files_are_listed(spark, tree):
    listing = list_landed_files(spark, f"{tree['root']}/accounts", f"{tree['root']}/reports")
    assert {r.path: r.size_bytes for r in listing.collect()} == {path: len(text) for path, text in tree["files"].items()}
    latest = latest_report_files(listing).where("account_key <> 'reports'")
    assert {r.source_path for r in latest.collect()} == {"reports/2019-01-02/a/2.json", "reports/2019-01-02/b/10.json"}


def test_latest_files_read_alone_equal_those_of_the_whole_tree(spark, tree):
    latest = latest_report_files(list_landed_files(spark, f"{tree['root']}/accounts", f"{tree['root']}/reports")).select("source_path")
    alone = read_latest_reports(spark, f"{tree['root']}/reports", latest)
    assert rows(alone) == rows(read_reports(spark, f"{tree['root']}/reports").join(latest, "source_path", "left_semi").select(alone.columns))
    assert alone.where("source_path LIKE '%/b/10.json'").count() == 2


def test_job_reads_the_source_documents(spark, tree):
    output = f"{tree['root']}/out"
    os.makedirs(output)
    job.insights_job(spark, f"{tree['root']}/accounts", f"{tree['root']}/reports", output)
    found = {tuple(x for x in r if x is not None) for r in job.read_insights(spark, output).collect()}
    assert found == {
        ("average_score", (120 + 20 + 80) / 3),
        ("users_by_employment", "STUDENT", 1), ("users_by_employment", "N/D", 1),
        ("score_ranges", "[0-50]", 0), ("score_ranges", "[51-100]", 1),
        ("enriched_bank_data", "b", "C", 3, 10.5),
    }


def test_stores_open_under_the_names_spark_uses(tmp_path):
    (tmp_path / "x").write_text("content")
    for uri in (f"{tmp_path}/x", f"file:{tmp_path}/x", f"file://{tmp_path}/x"):
        store, path = open_store(uri)
        assert store.open_input_stream(path).read() == b"content"
    assert open_store("s3a://bucket/folder?region=eu-west-1")[1] == "bucket/folder"
