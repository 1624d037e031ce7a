"""Where tables go when a session names no folder."""

import os
from types import SimpleNamespace

import pytest

from touchline.session import lake_root


@pytest.mark.parametrize(("master", "folder", "expected"), [
    ("local[8]", f"file:{os.getcwd()}/spark-warehouse", f"file:{os.getcwd()}/spark-warehouse/touchline"),
    ("local", "spark-warehouse", "spark-warehouse/touchline"),
    ("yarn", f"file:{os.getcwd()}/spark-warehouse", f"file:{os.getcwd()}/spark-warehouse/touchline"),
    ("spark://host:7077", f"file://{os.getcwd()}/spark-warehouse/", f"file://{os.getcwd()}/spark-warehouse/touchline"),
    ("local-cluster[2,1,1024]", "spark-warehouse", "spark-warehouse/touchline"),
    ("yarn", "file:/shared/spark-warehouse", "file:/shared/spark-warehouse/touchline"),
    ("yarn", "hdfs://name/user/hive/warehouse", "hdfs://name/user/hive/warehouse/touchline"),
])
def test_a_cluster_needs_a_named_folder(master, folder, expected):
    """The folder is the one that the session's warehouse setting names, Spark's own default included."""
    session = SimpleNamespace(conf={"spark.sql.warehouse.dir": folder}, sparkContext=SimpleNamespace(master=master))
    assert lake_root(session) == expected
