from pathlib import Path

import pytest

from tests.support.comparison import assert_matches_sql
from tierhouse.cli import main
from tierhouse.config import ConfigError, read_config
from tierhouse.jobs import JOBS
from tierhouse.plans import cold_path_sql

REPO_ROOT = Path(__file__).parent.parent
EXAMPLE_CONFIG = REPO_ROOT / "examples" / "lakehouse.toml"


def test_all_jobs_are_listed_in_cli_and_readme(capsys):
    main(["jobs"])
    stdout = capsys.readouterr().out
    readme = (REPO_ROOT / "README.md").read_text()
    assert [
        name for name in JOBS if f"  {name} " not in stdout or f"`{name}`" not in readme
    ] == []


def test_run_persists_tables_and_writes_output(spark, small_snapshot, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "run",
            "cause_csv_load",
            small_snapshot,
            "--database",
            "kept",
            str(tmp_path / "kept"),
            "--output",
            output,
        ]
    )
    for df in (spark.read.parquet(output), spark.table("kept.incident_facts")):
        assert_matches_sql(df, cold_path_sql.CAUSE_RECORDS, small_snapshot)


@pytest.mark.usefixtures("spark")
def test_run_shows_result_by_default(small_snapshot, capsys):
    main(["run", "dimension_preview", small_snapshot])
    assert "cell_value" in capsys.readouterr().out


def test_run_rejects_database_option_for_job_without_tables(capsys):
    with pytest.raises(SystemExit):
        main(["run", "dimension_preview", "folder", "--database", "name", "location"])
    assert "stores no table" in capsys.readouterr().err


def test_config_reads_password_from_environment(monkeypatch):
    monkeypatch.delenv("INCIDENT_DB_PASSWORD", raising=False)
    with pytest.raises(ConfigError, match="INCIDENT_DB_PASSWORD"):
        read_config(EXAMPLE_CONFIG)
    # Dummy password for this test only.
    monkeypatch.setenv("INCIDENT_DB_PASSWORD", "made-up")
    assert read_config(EXAMPLE_CONFIG).sources.connection.password == "made-up"


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("", "lacks the table 'connection'"),
        ("[connection]\npassword = ''", "password_variable"),
        ("[connection]\naddress = ''", "address"),
        ("[connection", "lakehouse.toml"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, text, message):
    (tmp_path / "lakehouse.toml").write_text(text)
    with pytest.raises(ConfigError, match=message):
        read_config(tmp_path / "lakehouse.toml")
