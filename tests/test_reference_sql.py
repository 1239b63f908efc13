"""Every job with reference SQL returns the same rows as DuckDB running it."""

import pytest

from carestar import jobs
from carestar.plans import sql
from conftest import data_dir
from reference import diff, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql.available())
def test_job_matches_reference_sql(spark, folder, name):
    root = data_dir(folder)
    spark_cols, spark_rows = rows_of_spark(getattr(jobs, name)(spark, root))
    sql_cols, sql_rows = rows_of_duck(duck(root), sql.statement(name))
    assert spark_cols == sql_cols
    assert spark_rows == sql_rows, diff(spark_rows, sql_rows)
