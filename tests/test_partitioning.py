"""Results do not depend on how the data is split."""

import pytest

from vigia.plans import budget, commitments, payments


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", [budget.budget_change_history, commitments.commitment_change_history,
                                 budget.budget_key_churn, payments.payables_for_commitments])
def test_same_result_with_other_partition_counts(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
