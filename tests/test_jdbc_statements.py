import pytest
from pyspark.sql import types as T

from sluice.plans.jdbc import column_types, merge_statement


def test_merge_statement_ansi():
    # table names are made up for the test
    sql = merge_statement("crm.accounts", "crm.stage", ["id"], ["id", "a", "b"], ["a"])
    assert sql == ('MERGE INTO crm.accounts t USING crm.stage s ON t."id" = s."id" '
                   'WHEN MATCHED THEN UPDATE SET "a" = s."a" '
                   'WHEN NOT MATCHED THEN INSERT ("id", "a", "b") VALUES (s."id", s."a", s."b")')


def test_merge_statement_mysql():
    sql = merge_statement("accounts", "stage", ["id"], ["id", "a"], ["a"], dialect="mysql")
    assert sql == ("INSERT INTO accounts (`id`, `a`) SELECT `id`, `a` FROM stage "
                   "ON DUPLICATE KEY UPDATE `a` = VALUES(`a`)")


def test_column_types_reject_nested():
    ok = T.StructType([T.StructField("id", T.LongType()), T.StructField("s", T.StringType())])
    assert column_types(ok) == ""
    assert column_types(ok, {"s": 80}) == "s VARCHAR(80)"
    bad = T.StructType([T.StructField("tags", T.ArrayType(T.StringType()))])
    with pytest.raises(TypeError):
        column_types(bad)
