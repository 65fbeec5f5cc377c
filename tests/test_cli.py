"""End-to-end tests of the lakehouse CLI. All patient data is synthetic."""

import pytest

from tests.support import assert_rows_equal
from wardlake import cli
from wardlake.plans.catalog import discover_plans
from wardlake.sources.feeds import CSV_FEEDS

RAW_LINES = {
    "encounters": "E1,P1,2025-03-01 09:00:00,north,inpatient,D1,final",
    "demographics": "P1,Ada Example,1971-11-30,000-45-6712,F",
    "providers": "D1,Dr Example,Cardiology",
    "claims": "C1,P1,120.50,PAID",
    "billing": "B1,P1,150",
    "labs": "L1,P1,Glucose,5.4",
}


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def write(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines))
    return path.parent


def test_feeds_changes_and_deliveries_propagate_to_gold(spark, lake, tmp_path, run):
    for feed, line in RAW_LINES.items():
        raw_dir = write(
            tmp_path / "raw" / f"{feed}.csv", ",".join(CSV_FEEDS[feed]), line
        )
    write(
        raw_dir / "encounters_cdc.json",
        '{"op": "U", "encounter_id": "E1", "status": "AMENDED"}',
    )
    assert run("refresh", raw_dir, lake.root) == 0
    assert run("health", lake.root) == 0
    assert run("health", lake.root, "--not-before", "2025-03-02") == 1

    insert_event = '{"change_seq": 1, "op": "I", "encounter_id": "E2", "patient_id": "P1", "event_time": "2025-03-02"}'
    run(
        "apply-changes", write(tmp_path / "changes" / "1.json", insert_event), lake.root
    )
    delivery_lines = (
        ",".join(CSV_FEEDS["encounters"]),
        "E3,P1,2025-03-01,south,emergency,D1,final",
    )
    run(
        "load-deliveries",
        write(tmp_path / "deliveries" / "1.csv", *delivery_lines),
        lake.root,
    )
    run(
        "compact",
        lake.encounters.path,
        "patient_id",
        "encounter_id",
        "--dates",
        "2025-03-01",
    )
    assert_rows_equal(
        lake.encounters.read().select("status"), [("AMENDED",), (None,), ("FINAL",)]
    )
    assert_rows_equal(
        lake.encounter_daily.read().select("facility"),
        [("NORTH",), ("SOUTH",), (None,)],
    )

    run("export", lake.patient_360.path, "--output", tmp_path / "export")
    exported_df = spark.read.parquet(f"{tmp_path}/export")
    assert_rows_equal(
        exported_df.select("date_of_birth", "total_encounters", "total_claim_amount"),
        [("1971-**-**", 3, 120.5)],
    )

    deletes_dir = write(
        tmp_path / "deletion" / "1.json", '{"op": "D", "encounter_id": "E2"}'
    )
    assert run("check", lake.encounters.path) == 1
    run("merge", lake.encounters.path, deletes_dir)
    assert run("check", lake.encounters.path) == 0
    assert lake.encounters.partitions() == {"2025-03-01"}


def test_pending_messages_are_landed_checked_and_reported(lake, tmp_path, run, capsys):
    inbox_dir = write(
        tmp_path / "inbox" / "1.json", '{"message_id": "M1", "message_type": "ADT"}'
    )
    run("land-messages", inbox_dir, lake.root, tmp_path / "landing")
    run("check-messages", inbox_dir, lake.root, tmp_path / "checking")
    assert_rows_equal(lake.landed_messages.read().select("message_id"), [("M1",)])
    stderr = capsys.readouterr().err
    assert (
        "1.json has 1 messages (ADT 1)" in stderr
        and "BREACHED" in stderr
        and "patient_id 100.0% null" in stderr
    )


def test_plans_are_listed_with_descriptions_and_output_is_masked(
    run, awkward_archive, capsys
):
    run("plans")
    plan_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in plan_lines] == list(discover_plans()) and all(
        line.endswith(".") for line in plan_lines
    )
    run("run", "patient_risk", awkward_archive)
    stdout = capsys.readouterr().out
    assert "1900-**-**" in stdout and "1900-01-01" not in stdout
