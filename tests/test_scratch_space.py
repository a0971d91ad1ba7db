import os

import pytest

from rowkeep.session import materialize, scratch_scope, temporary_folder


def test_scratch_space_supports_hadoop_only_file_systems(spark, tmp_path):
    session = spark.newSession()
    # Hadoop supports the viewfs scheme, but Arrow does not.
    session.conf.set("fs.viewfs.mounttable.cluster.link./shared", tmp_path.as_uri())
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", "viewfs://cluster/shared")
    (tmp_path / "not ours").mkdir()
    with scratch_scope(session):
        assert materialize(session.range(5)).count() == 5
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_temporary_folder_is_removed_on_exception(spark):
    with pytest.raises(ZeroDivisionError), temporary_folder(spark, "trial") as folder:
        assert os.path.isdir(folder)
        raise ZeroDivisionError
    assert not os.path.exists(folder)
