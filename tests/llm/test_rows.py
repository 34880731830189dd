from pyspark.sql import functions as F

from feedworks.cli import main
from feedworks.llm import queries
from feedworks.llm.rows import skew_aware_join, sample_rows, with_rank
from feedworks.session import default_settings


def test_skew_aware_join_splits_skewed_partition(spark, capsys):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, null, id) AS key"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with default_settings(spark, settings):
        joined_df = skew_aware_join(df, df.groupBy("key").count(), "key").agg(
            F.sum("count"), F.max("id")
        )
        assert joined_df.collect() == [(20_000**2 + 40_000, 59_999)]
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    baseline, partitioned = (
        sample_rows(spark.range(0, 5000, 1, n), 100, "id").collect() for n in (1, 7)
    )
    assert len(baseline) == 100 and baseline == partitioned
    assert sample_rows(spark.range(30), 100, "id").count() == 30


def test_with_rank_splits_skewed_slice_without_changing_ranks(spark):
    # A third of the rows are exact duplicates, and another third are distinct but share a null key.
    df = spark.range(0, 3000, 1, 5).selectExpr(
        "if(id % 3 = 2, id, null) AS key", "if(id % 3 = 0, 0, id) AS first"
    )

    def collect_ranks(slice_rows):
        ranked_df = with_rank(
            df, F.col("first") % 2, F.pmod(F.xxhash64("key"), F.lit(64)), slice_rows
        )
        return ranked_df.select(
            "row.first", "rank", F.spark_partition_id().alias("task")
        ).collect()

    unsplit_rows = collect_ranks(3000)
    split_rows = collect_ranks(50)
    assert sorted(row[:2] for row in split_rows) == sorted(
        row[:2] for row in unsplit_rows
    )
    assert sorted(row.rank for row in split_rows if row.first % 2 == 0) == list(
        range(2000)
    )
    assert len({row.task for row in split_rows if row.first == 0}) > 4
    assert len({row.task for row in split_rows if row.first % 3 == 1}) > 4


def test_job_runs_from_cli(spark, small, tmp_path):
    output_path = str(tmp_path / "shards")
    assert (
        main(
            [
                "--output",
                output_path,
                "shard_documents",
                "--source",
                small,
                "--shards",
                "3",
            ],
            queries,
        )
        == 0
    )
    assert spark.read.parquet(output_path).select("shard").distinct().count() == 3
