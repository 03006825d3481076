from types import SimpleNamespace

import pytest

from hrefinery import filesystem
from hrefinery.sinks import database
from hrefinery.workspace import (
    SHARED_FOLDER_CONFIG_KEY,
    materialize,
    new_folder,
    temporary_stages,
)


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_folder_config(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        new_folder(session, "stage")


def test_cluster_uses_folder_database_instead_of_embedded_jdbc(spark, monkeypatch):
    assert isinstance(database.create_temp_database(spark), database.JdbcDatabase)
    monkeypatch.setattr(database, "runs_in_one_process", lambda _: False)
    assert isinstance(database.create_temp_database(spark), database.FolderDatabase)


def test_temporary_stages_deletes_only_files_created_in_context(spark):
    existing_df = materialize(spark.range(3))
    with temporary_stages():
        temp_files = materialize(existing_df).inputFiles()
    assert temp_files and not any(filesystem.exists(spark, path) for path in temp_files)
    assert existing_df.count() == 3
