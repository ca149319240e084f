"""Random forests on tables too large for Spark ML's trainer. All test data is synthetic."""

import numpy as np
import pytest

from casetide import schemas
from casetide.sources.warehouse import Warehouse
from tests.awkward import BASE_TIMESTAMP
from tests.support import assert_same_rows, report, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def lines(spark, n_rows: int):
    return spark.range(0, n_rows, numPartitions=5).selectExpr(
        "concat('Region ', id % 7) AS region_name",
        "pmod(hash(id), 300) AS total_this_year",
        "pmod(hash(id, 1), 40) AS total_last_year",
        "0L AS population",
        "div(total_this_year * total_last_year, 100) + id % 7 * 9 + pmod(hash(id, 2), 9) AS label",
    )


def test_many_report_files_are_read_in_bounded_splits(spark, tables):
    rng = np.random.default_rng(0)
    files = [
        (f"job/{n}_table1.txt", BASE_TIMESTAMP, rng.bytes(2**20)) for n in range(20)
    ]
    warehouse = Warehouse(spark, tables({schemas.REPORT_FILES: files}))
    with settings(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        report_files = warehouse.read(schemas.REPORT_FILES)
        assert report_files.rdd.getNumPartitions() == 3
        assert_same_rows(report_files[["file_path"]], [file[:1] for file in files])
