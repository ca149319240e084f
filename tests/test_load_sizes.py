"""The weekly load sizes partitions by row count and restores the session configuration."""

from casetide import plans, schemas
from casetide.operators import frames, loads
from tests.awkward import BASE_TIMESTAMP
from tests.support import report

PARTITION_CONF_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def test_large_batch_uses_more_and_smaller_partitions(spark, tables, monkeypatch):
    lines = (f"Region {i}\t{i}" for i in range(200))
    data_dir = tables(
        {schemas.REPORT_FILES: [("job/table1.txt", BASE_TIMESTAMP, report(*lines))]}
    )
    original_conf = list(map(spark.conf.get, PARTITION_CONF_KEYS))
    conf_during_load = []
    original_first_deliveries = loads.first_deliveries

    def spy_first_deliveries(*args):
        conf_during_load.extend(map(spark.conf.get, PARTITION_CONF_KEYS))
        return original_first_deliveries(*args)

    monkeypatch.setattr(frames, "_ROWS_PER_SHUFFLE_PARTITION", 10, raising=False)
    monkeypatch.setattr(loads, "first_deliveries", spy_first_deliveries)
    assert plans.weekly_report_etl(spark, data_dir).count() == 200
    assert conf_during_load == ["20", str(2**24), str(2**23)]
    assert list(map(spark.conf.get, PARTITION_CONF_KEYS)) == original_conf
