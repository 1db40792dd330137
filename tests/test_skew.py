"""Test jobs on skewed data (one company has a third of the rows) without broadcast joins or AQE."""

from functools import partial

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans.maintenance import layout, repairs
from ledgerloom.schemas import INCOME_STATEMENT
from ledgerloom.session import settings
from tests.support import add_row_ids, report, year_end

NUM_ROWS = 6_000
NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_skewed_company_id(row_index: int) -> int:
    return 0 if row_index % 3 == 0 else row_index % 1_000


@pytest.fixture
def largest_share(spark, monkeypatch):
    """Return a function that runs a job and measures the skew of one of its joins.

    Skew is measured as the fraction of the join's output rows in its largest partition.
    """

    def measure_skew(module, join_name: str, job) -> float:
        original_join = getattr(module, join_name)
        partition_sizes = []

        def join_spy(*args):
            joined_df = original_join(*args)
            partition_ids = joined_df.withColumn(
                "task", F.spark_partition_id()
            ).toArrow()["task"]
            partition_sizes.extend(
                partition_ids.value_counts().field("counts").to_pylist()
            )
            return joined_df

        monkeypatch.setattr(module, join_name, join_spy)
        with settings(spark, NO_BROADCAST_OR_AQE_CONF):
            job()
        return max(partition_sizes) / sum(partition_sizes)

    return measure_skew


def test_archive_periods_distributes_hot_key_across_partitions(
    store, table, largest_share
):
    facts = [
        (get_skewed_company_id(i), INCOME_STATEMENT, year_end(2000 + i % 7), f"m{i}", 1)
        for i in range(NUM_ROWS)
    ]
    store.facts.replace(table("financial_statements", add_row_ids(facts)))
    assert (
        largest_share(layout, "salted_lookup", lambda: layout.archive_periods(store))
        < 1 / 6
    )


def test_rename_metric_distributes_null_keys_across_partitions(
    store, table, largest_share
):
    facts = [
        (get_skewed_company_id(i) or None, INCOME_STATEMENT, None, "old", 1)
        for i in range(NUM_ROWS)
    ]
    store.facts.replace(table("financial_statements", add_row_ids(facts)))
    rename_job = partial(repairs.rename_metric, store, "old", "new")
    assert largest_share(repairs, "salted_lookup", rename_job) < 1 / 6
