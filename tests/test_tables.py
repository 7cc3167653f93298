import pytest
from pyspark.sql import functions as F

from tessera.tables import new_run_dir, persist_ordered, shared_dir, write_table


def test_order_and_partitions_depend_on_rows_only(spark):
    layouts = []
    for parts in (1, 7):
        df = persist_ordered(spark.range(100).repartition(parts), 4)
        layouts.append(df.select("id", F.spark_partition_id()).collect())
        df.unpersist()
    assert layouts[0] == layouts[1] and len(layouts[0]) == 100


def test_a_failed_run_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        write_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id")), path)
    assert spark.read.parquet(path).count() == 3
    assert write_table(spark.read.parquet(path).union(spark.range(2)), path).count() == 5


def test_run_dirs_are_fresh_and_inside_the_shared_folder(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))
    back = write_table(spark.range(3), f"{a}/t")
    assert back.count() == 3
