"""Corpus pipeline: filter toxicity, deduplicate, decontaminate, mix sources and write token files.

Each stage takes a Spark session, the previous stage's output and the data directory. Each result is
written to shared storage and read back, so losing an executor recomputes part of one stage at most.

Every stage except the last preserves all columns, regardless of name, and accepts texts of any length.
Empty input gives empty output. A null source is treated as a distinct source, and a null language has no
effect. A row with a null doc_id can be dropped as toxic, but not as a duplicate or a benchmark leak. The
near-duplicate stage keeps one copy of identical rows; the other stages treat every copy the same way.
"""

from pyspark.sql import DataFrame, SparkSession

from lendspark.llm.cli import main
from lendspark.llm.decontamination import drop_contaminated
from lendspark.llm.jaccard_join import deduplicate_by_similarity
from lendspark.llm.mixing import cyclic_weights, plan_mix
from lendspark.llm.queries import write_and_checksum_shards, train_toxicity_model
from lendspark.llm.tables import read_table
from lendspark.llm.toxicity import drop_toxic
from lendspark.workspace import new_temp_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on 5-word shingles at a Jaccard similarity of 0.8, keeping the smallest id in each cluster.

    Texts with no words are always kept.
    """
    return deduplicate_by_similarity(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to weights 1, 2, 3, 1, ..., using each document at most three times.

    Texts with no words are dropped.
    """
    return plan_mix(docs, cyclic_weights(docs)).texts()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, as token ids in shards that each preserve the overall source mix.

    Returns each row's shard, position and checksum, read back from the files.
    """
    return write_and_checksum_shards(docs, files_dir or new_temp_dir(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, files_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data directory and return the last stage's output.

    Token files are written to ``files_dir``, or by default to a new directory in shared storage, whose path is logged.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = new_temp_dir(spark)
    for name, stage in STAGES:
        stage_kwargs = {"files_dir": files_dir} if stage is write_tokens else {}
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
            f"{checkpoint_dir}/{name}"
        )
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


if __name__ == "__main__":
    main([run])
