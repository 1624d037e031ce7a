"""CSV files whose columns and types nobody declared, and declared ones whose files differ."""

import datetime

import pytest
from touchline.sources.lake import Lake
from touchline.sources.tables import read_csv, read_undeclared_csv


def test_types_and_headers_are_found(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b,A,,n,t,x,big,z\n1,"x ""y"" \n z",007,7 ,1.5,2024-01-02 03:04:05,\\N,3000000000,-0\n2,"",\\N," ",2,2024-01-02 03:04:05.5,\\N,1,0\n')
    (tmp_path / "b.csv").write_text("b,a,new\nq\\,5,1e5\n")
    table = read_undeclared_csv(spark, str(tmp_path))
    assert dict(table.dtypes) == {"a": "int", "b": "string", "A_c2": "string", "_c3": "string", "n": "double", "t": "timestamp_ntz", "x": "string", "big": "bigint", "z": "string", "new": "string"}
    at = datetime.datetime(2024, 1, 2, 3, 4, 5)
    assert sorted(map(tuple, table.collect())) == [
        (1, 'x "y" \n z', "007", "7 ", 1.5, at, None, 3000000000, "-0", None), (2, "", None, " ", 2.0, at.replace(microsecond=500000), None, 1, "0", None),
        (5, "q\\", None, None, None, None, None, None, None, "1e5")]


def test_declared_files_with_other_columns_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    assert read_csv(spark, str(tmp_path), "", "b int, a int").first() == (2, 1)
    (tmp_path / "b.csv").write_text("b,a\n1,2\n3,4\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), "", "b int, a int").collect()
