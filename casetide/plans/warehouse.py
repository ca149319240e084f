"""Building everything that analysts and the text-to-SQL front end can query."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetide import schemas
from casetide.operators import profiles
from casetide.operators.frames import materialize, small_tasks
from casetide.plans.dimensions import census_load, dictionary_load, symptom_load
from casetide.plans.loads import weekly_report_etl
from casetide.plans.marts import dashboard_refresh
from casetide.plans.registry import registry_write
from casetide.sources.warehouse import Warehouse
from casetide.views import PUBLIC_NAMES, PUBLIC_TABLES, VIEWS

# In an order in which each load comes after those whose tables it reads.
_LOAD_JOBS = (
    weekly_report_etl,
    dictionary_load,
    symptom_load,
    census_load,
    registry_write,
    dashboard_refresh,
)


def warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all loads into one warehouse, and list each column of its nine tables and two views.

    All eleven are attached to Spark's catalog, where any session finds them by name and sees later
    loads. Delivered rows are copied in, so another application needs only the output folder.
    Started again after a failure, the build goes on from the load that failed. Each column comes
    with its type, its table's number of rows and its own number of nulls.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def sized_for_staging() -> AbstractContextManager[None]:
        return small_tasks(spark, warehouse.read(schemas.STAGING).count())

    with warehouse.run("warehouse_build") as run:
        tables = [warehouse.table(spec) for spec in PUBLIC_TABLES]
        with sized_for_staging():
            for load in _LOAD_JOBS:
                run.stage(
                    load.__name__, partial(load, spark, data_dir, warehouse.output_dir)
                )
            for table in tables:
                if table.reads_seed():
                    table.compact()
    warehouse.attach()
    with sized_for_staging():
        public = {name: warehouse.catalog.read(name) for name in PUBLIC_NAMES}
        columns = materialize(profiles.null_counts(public))
    is_view = col("table_name").isin(*VIEWS).alias("is_view")
    return columns.select(
        "table_name", "column_name", is_view, "data_type", "n_rows", "n_null"
    )
