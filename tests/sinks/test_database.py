import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support.comparison import get_physical_plan, collect_rows, collect_values
from tests.support.failures import with_task_failure, local_path
from tests.support.inputs import table
from tierhouse.runtime import folders
from tierhouse.runtime.lineage import materialize
from tierhouse.sinks.database import BucketSpec, Database, SplitTarget

PARTS_SCHEMA = "name string, part bigint"


def test_create_does_not_modify_existing_table(spark, database, tmp_path):
    comment = "It's {first} \\"
    database.create(
        "numbers", spark.range(2), comment=comment, location=str(tmp_path / "given")
    )
    assert collect_values(
        database.create("numbers", spark.range(9), if_not_exists=True)
    ) == [0, 1]
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        database.create("numbers", spark.range(9))
    assert (
        collect_values(database.read("numbers"))
        == collect_values(spark.read.parquet(str(tmp_path / "given")))
        == [0, 1]
    )
    assert spark.catalog.getTable(database.qualified("numbers")).description == comment


def test_overwrite_supports_self_reference_and_schema_change(spark, database):
    initial_df = database.overwrite("numbers", spark.range(2))
    assert collect_values(
        database.overwrite("numbers", initial_df.select((F.col("id") + 10).alias("id")))
    ) == [10, 11]
    assert database.overwrite(
        "numbers", table(spark, "name string", ("a",))
    ).first().asDict() == {"name": "a"}


def test_failed_overwrite_preserves_existing_table(spark, database):
    database.overwrite("numbers", spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        database.overwrite("numbers", with_task_failure(spark.range(9)))
    assert collect_values(database.read("numbers")) == [0, 1]


def test_overwrite_only_removes_versions_from_current_run(spark, database):
    database.overwrite("numbers", spark.range(1))
    versions_dir = local_path(database.location) / "numbers"
    (previous_version,) = versions_dir.iterdir()
    next_run_db = Database(spark, database.name, database.location)
    for row_count in (2, 3, 4):
        next_run_db.overwrite("numbers", spark.range(row_count))
    assert previous_version.exists() and len(list(versions_dir.iterdir())) == 3


def test_overwrite_rejects_managed_table(spark, database):
    spark.range(1).write.saveAsTable(database.qualified("managed"))
    with pytest.raises(ValueError, match="managed"):
        database.overwrite("managed", spark.range(9))
    assert collect_values(database.read("managed")) == [0]


def test_overwrite_split_routes_each_row_to_one_table_and_warns_on_rejects(
    spark, database, caplog
):
    def write_split(*values):
        df = table(
            spark, "value int, note string", *[(value, "note") for value in values]
        )
        accepted_target = SplitTarget("good", ["value"])
        rejected_target = SplitTarget("bad", df.columns)
        return database.overwrite_split(
            df, F.col("value") > 0, accepted_target, rejected_target
        )

    assert write_split(1).rejected.count() == 0 and not caplog.records
    result = write_split(2, 0, None)
    assert (collect_rows(result.accepted), collect_rows(result.rejected)) == (
        [(2,)],
        [(None, "note"), (0, "note")],
    )
    assert result.everything.count() == 3 and f"{database.name}.bad" in caplog.text


@pytest.mark.usefixtures("no_broadcast")
def test_identically_bucketed_tables_join_without_shuffle(spark, database):
    left_df, right_df = (
        database.create(name, spark.range(50), buckets=BucketSpec("id", 4))
        for name in ("left", "right")
    )
    assert "Exchange" not in get_physical_plan(left_df.join(right_df, "id"))


def test_file_format_is_configurable(spark, tmp_path):
    database = Database(
        spark, "stored_as_orc", str(tmp_path / "a b"), file_format="orc"
    )
    assert collect_values(database.overwrite("numbers", spark.range(2))) == [0, 1]
    assert list(tmp_path.rglob("*.orc"))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = folders.qualify_path(spark, spark.conf.get("spark.checkpoint.dir"))
    assert all(
        local_path(uri).is_relative_to(local_path(checkpoint_dir))
        for uri in materialize(spark.range(9)).inputFiles()
    )


def test_discard_preserves_user_provided_directory(spark, tmp_path):
    folders.FolderAllocator(spark).discard(str(tmp_path))
    assert tmp_path.exists()
