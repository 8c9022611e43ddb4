"""Tables in several files and paths given as URIs behave like single local files."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnscore.functions.parsing import parse_amount, parse_event_time
from txnscore.plans import scores
from txnscore.streaming.common import read_batches, stream_table, versions, write_batch


def test_streams_a_table_of_several_files(spark, small_dir, tmp_path):
    whole = spark.read.parquet(f"{small_dir}/transactions.parquet")
    whole.repartition(3).write.parquet(f"{tmp_path}/transactions.parquet")
    out = f"file://{tmp_path}/out"
    query = (stream_table(spark, str(tmp_path), "transactions").writeStream.trigger(availableNow=True)
             .option("checkpointLocation", f"{tmp_path}/state").foreachBatch(lambda df, i: write_batch(df, out, i)).start())
    query.awaitTermination()
    assert read_batches(spark, out).count() == whole.count()


def test_current_scores_take_batches_in_any_order(spark, small_dir, tmp_path):
    whole = spark.read.parquet(f"{small_dir}/risk_scores.parquet")
    expected = scores.current_risk_scores(spark, small_dir)
    table = f"file://{tmp_path}/table"
    for part in (2, 0, 1):
        whole.where(F.pmod(F.xxhash64("score_id"), F.lit(3)) == part).write.parquet(f"{tmp_path}/{part}/risk_scores.parquet")
        result = scores.current_risk_scores(spark, f"{tmp_path}/{part}", table)
    assert versions(spark, table) == [0, 1, 2]
    assert sorted(map(str, result.collect())) == sorted(map(str, expected.select(result.columns).collect()))


def test_text_with_a_final_newline_is_not_a_time(spark):
    rows = spark.createDataFrame([("2024-01-02 03:04:05\n",), ("2024-01-02T03:04:05Z\n",)], "t string")
    assert rows.select(parse_event_time("t").alias("x")).where("x is not null").count() == 0
    assert spark.range(1).select(parse_amount(F.lit(" 12\n"))).first()[0] == 12.0
