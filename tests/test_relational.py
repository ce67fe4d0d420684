import pytest

from sparklake.plans import relational
from tests.compare import assert_same, duck

EXACT = [
    (relational.jdbc_table_discovery, relational.JDBC_TABLE_DISCOVERY_SQL),
    (relational.jdbc_spark_schema, relational.JDBC_SPARK_SCHEMA_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_pattern_is_exact_on_schema(spark):
    rows = [
        ("app2db", "pct%_x", "id", 1, "BIGINT", "NO", "PRI"),
        ("app2db_archive", "t", "id", 1, "int", "NO", "PRI"),
        ("app2dbx", "t", "id", 1, "int", "NO", "PRI"),
        ("App2db", "t", "id", 1, "int", "NO", "PRI"),
        ("app2db", "Mixed_Case", "b", 2, "Weird", "YES", ""),
        ("app2db", "Mixed_Case", "a", 1, "datetime", "YES", ""),
    ]
    df = spark.createDataFrame(rows, "table_schema string, table_name string, column_name string, "
                               "ordinal_position int, data_type string, is_nullable string, column_key string")
    got = {r.table_name: r for r in relational.discover_tables(df).collect()}
    assert set(got) == {"pct%_x", "Mixed_Case"}
    assert got["Mixed_Case"].columns == ["a", "b"] and got["Mixed_Case"].primary_key == []
    assert got["Mixed_Case"].catalog_name == "app2db_mixed_case"
    types = {r.column_name: r.spark_type for r in relational.scan_schema(df).collect()}
    assert types == {"id": "bigint", "b": "string", "a": "timestamp"}
