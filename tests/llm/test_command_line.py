import pytest

from tierhouse.llm.__main__ import main
from tierhouse.llm.jobs import JOBS


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_all_output_rows(spark, small_snapshot, tmp_path):
    main(["document_licenses", small_snapshot, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200
