import pytest

from revtide.llm.batches import repartition_for_parallelism
from tests.llm.support import collect_column_by_id, documents, generate_text

TEXTS = [None, "", *[generate_text(200, seed % 150) for seed in range(200)]]


def write_and_read_documents(spark, data_dir, texts, num_files):
    documents(spark, texts).repartition(num_files).write.parquet(
        str(data_dir / "documents")
    )
    return spark.read.parquet(str(data_dir / "documents"))


def test_repartitions_single_file_to_default_parallelism(spark, tmp_path):
    repartitioned_df = repartition_for_parallelism(
        write_and_read_documents(spark, tmp_path, TEXTS, 1), task_bytes=100
    )
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
    assert collect_column_by_id(repartitioned_df, "text") == TEXTS


def test_skips_repartition_with_one_file_per_core(spark, tmp_path):
    df = write_and_read_documents(
        spark, tmp_path, TEXTS, spark.sparkContext.defaultParallelism
    )
    assert repartition_for_parallelism(df, task_bytes=100) is df


@pytest.mark.parametrize("texts", [TEXTS, []], ids=["small", "empty"])
def test_skips_repartition_when_input_is_too_small_for_two_tasks(
    spark, tmp_path, texts
):
    df = write_and_read_documents(spark, tmp_path, texts, 1)
    assert repartition_for_parallelism(df) is df
