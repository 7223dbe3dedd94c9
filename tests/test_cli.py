"""Tests for the command-line interface and the settings file."""

import json
from dataclasses import asdict

import pytest

from martwright import Site, Store
from martwright.cli import main
from martwright.jobs import JOBS
from martwright.marts.charges import CHARGES
from martwright.plans.refresh import refresh
from martwright.sources.schemas import VW_SCHEDULE
from tests.plain_clinic import charge
from tests.support import collect_rows, collect_values, write_table


def test_settings_round_trip_through_json_and_keep_defaults():
    assert Site.from_json(json.dumps(asdict(Site()), default=str)) == Site()
    site = Site.from_json('{"statuses": {"captured": ["DONE"]}}')
    assert (site.statuses.captured, site.statuses.no_show) == (("DONE",), ("N",))


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('{"patients": {"name": []}}', "site.patients has no setting name"),
        ('{"patients": {"names": "DEMO"}}', "site.patients.names must be a list"),
        ('{"patients": {"mrns": [4242]}}', "site.patients.mrns cannot be 4242"),
    ],
)
def test_invalid_settings_exit_with_error(tmp_path, capsys, text, complaint):
    (tmp_path / "site.json").write_text(text)
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "refresh",
                "--sources",
                "in",
                "--store",
                "out",
                "--site",
                f"{tmp_path}/site.json",
            ]
        )
    assert complaint in capsys.readouterr().err


def test_refresh_follow_repair_and_compact_commands(
    spark, delivery, options, tmp_path, capsys
):
    def run_and_get_charge_ids(*args):
        main([*args, "--store", options.store_dir])
        return collect_values(Store(spark, options.store_dir).read(CHARGES), "chg_id")

    source_args = ["--sources", delivery()]
    landing_dir = tmp_path / "landing"
    assert run_and_get_charge_ids("refresh", *source_args) == [55]
    assert "diagnoses_delta" in capsys.readouterr().out
    write_table(
        landing_dir / "charge" / "1.parquet", "charge", [charge(), charge(chg_id=56)]
    )
    assert run_and_get_charge_ids(
        "follow", "charges", "--landing", str(landing_dir), *source_args
    ) == [55, 56]
    assert run_and_get_charge_ids("repair", *source_args) == [55]
    assert run_and_get_charge_ids("compact") == [55]
    assert "/charges/rows-" in capsys.readouterr().out


def test_views_deliver_and_receive_commands(spark, clinic, options, tmp_path, capsys):
    refresh(clinic(), CHARGES)
    store_args = ["--store", options.store_dir]
    query = "SELECT visit_key FROM by_command.charges"
    main(["views", *store_args, "--database", "by_command", "--query", query])
    assert "20210304-7" in capsys.readouterr().out
    main(["deliver", *store_args])
    main(
        [
            "receive",
            "--outbox",
            f"{options.store_dir}/outbox",
            "--store",
            f"{tmp_path}/copy",
        ]
    )
    assert collect_values(Store(spark, f"{tmp_path}/copy").read(CHARGES), "chg_id") == [
        55
    ]


def test_run_passes_parameters_and_writes_output(spark, delivery, tmp_path):
    source_dir = delivery(charge=[charge(chg_id=n) for n in range(6)])
    job_args = ["run", "coding_audit_sample", "--parameters", '{"per_stratum": 2}']
    main([*job_args, "--sources", source_dir, "--output", f"{tmp_path}/sample"])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/sample"), "weight") == [
        (3.0,),
        (3.0,),
    ]


def test_land_reports_landed_and_quarantined_counts(spark, options, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    # The second record is deliberately malformed.
    csv_lines = [",".join(VW_SCHEDULE.columns), "1" + "," * 10, "x" + "," * 10]
    (tmp_path / "in" / "day.csv").write_text("\n".join(csv_lines))
    main(["land", "--extracts", f"{tmp_path}/in", "--store", options.store_dir])
    assert "1 rows landed, 1 in quarantine" in capsys.readouterr().out


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()
