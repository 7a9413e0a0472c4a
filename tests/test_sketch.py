"""Approximate commitments per creditor stay within 5% of the exact count."""

from pyspark.sql import functions as F

from vigia.functions import commitment_code
from vigia.plans import commitments


def worst_error(spark, root):
    approx = commitments.approx_commitments_per_creditor(spark, root)
    exact = spark.read.parquet(f"{root}/commitment_snapshots.parquet").groupBy(
        "run_id", "numCpfCnpj").agg(F.countDistinct(commitment_code(F.col("codEmpenho"))).alias("exact"))
    joined = approx.join(exact, (approx.run_id == exact.run_id)
                         & approx.numCpfCnpj.eqNullSafe(exact.numCpfCnpj), "full_outer")
    row = joined.select(
        F.max(F.abs(F.col("commitments") - F.col("exact")) / F.col("exact")).alias("err"),
        F.count_if(F.col("commitments").isNull() | F.col("exact").isNull()).alias("unmatched")).first()
    return row["err"], row["unmatched"]


def test_within_five_percent_on_the_tables(spark, sf001, odd):
    for root in (sf001, odd):
        err, unmatched = worst_error(spark, root)
        assert unmatched == 0 and err <= 0.05


def test_within_five_percent_on_a_large_hot_group(spark, scratch):
    big = spark.range(200_000).select(
        F.lit("R1").alias("run_id"), F.col("id").alias("row_seq"),
        F.col("id").cast("string").alias("codEmpenho"), F.lit("47210385000170").alias("numCpfCnpj"))
    small = spark.createDataFrame([("R1", 1_000_000, None, "1"), ("R1", 1_000_001, " ", "1")],
                                  "run_id string, row_seq long, codEmpenho string, numCpfCnpj string")
    big.unionByName(small).write.parquet(f"{scratch}/commitment_snapshots.parquet")
    got = {r["numCpfCnpj"]: r["commitments"] for r in
           commitments.approx_commitments_per_creditor(spark, scratch).collect()}
    assert abs(got["47210385000170"] - 200_000) / 200_000 <= 0.05
    assert got["1"] == 1.0
