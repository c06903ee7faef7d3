"""Queries that run each corpus operator with production settings on the full tables in a data directory.

Queries that write files use ``files_dir``, which defaults to a new temporary directory in shared storage.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, octet_length, sha2, struct

from lendspark.llm.conversations import ConversationRepair
from lendspark.llm.decontamination import flag_contaminated
from lendspark.llm.files import resolve_tokenizer_path
from lendspark.llm.jaccard_join import JaccardJoin, JoinSettings
from lendspark.llm.language import LanguageModel
from lendspark.llm.line_dedup import (
    LineDedupSettings,
    apply_bitmaps,
    build_keep_bitmaps,
)
from lendspark.llm.mixing import (
    MixSettings,
    cyclic_weights,
    assign_stratified_shards,
    plan_mix,
    word_count,
)
from lendspark.llm.quality import score_quality
from lendspark.llm.sampling import in_fold
from lendspark.llm.sharding import assign_shards, write_shards
from lendspark.llm.tables import broadcast_or_salted_join, read_table, read_texts
from lendspark.llm.text import text_or_empty
from lendspark.llm.token_counts import count_tokens
from lendspark.llm.token_store import (
    read_token_store,
    write_token_shards,
    write_token_store,
)
from lendspark.llm.toxicity import ToxicityModel
from lendspark.llm.vector_codes import compress_vectors
from lendspark.llm.warc import read_archives, write_archives
from lendspark.workspace import materialize_as_table, new_temp_dir, materialize

STORE_TOKENIZER, END_ID = "word_bpe_49k.json", 1
COUNT_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
NUM_SHARDS = 64


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a data mix with source weights 1, 2, 3, 1, ..."""
    sizes_df = materialize(
        read_texts(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    mix_plan = plan_mix(sizes_df, cyclic_weights(sizes_df), col("size"))
    return mix_plan.documents.select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source"
    )


def token_files(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, then read the files back and return each document's offset and checksum."""
    output_dir = files_dir or new_temp_dir(spark)
    write_token_store(
        read_table(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(STORE_TOKENIZER),
        END_ID,
    )
    return _read_token_checksums(spark, output_dir).drop("shard")


def write_and_checksum_shards(
    docs_df: DataFrame, output_dir: str, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Write a data mix as stratified token shards, then read them back and return each document's checksum."""
    write_token_shards(
        assign_stratified_shards(docs_df, settings),
        output_dir,
        resolve_tokenizer_path(STORE_TOKENIZER),
        END_ID,
    )
    return _read_token_checksums(docs_df.sparkSession, output_dir)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact token count and its longest prefix that fits in 4,096 tokens."""
    return count_tokens(
        read_texts(spark, data_dir),
        resolve_tokenizer_path(COUNT_TOKENIZER),
        TOKEN_LIMIT,
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained with one third of the documents held out."""
    is_held_out = in_fold(3, 1)
    model = LanguageModel.fit(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions_df = model.identify(read_texts(spark, data_dir))
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.85 on 4-word shingles."""
    docs_df = read_table(spark, data_dir, "documents")
    return JaccardJoin.of(docs_df, JoinSettings(width=4, threshold=0.85)).components()


def document_shards(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards and return each document's shard and size in bytes."""
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents"), range(NUM_SHARDS)
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return write_shards(sharded_df, files_dir or new_temp_dir(spark)).select(
        "doc_id", "shard", n_bytes
    )


def page_archives(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read the records back in strict mode, failing on any unreadable section."""
    output_dir = files_dir or new_temp_dir(spark)
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records_df = read_archives(spark, output_dir, payloads=False, strict=True)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the weighted vote of the quality rules."""
    scored_df, _ = score_quality(read_texts(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "p_good")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained with one fifth of the documents held out."""
    score = train_toxicity_model(spark, data_dir).score().alias("score")
    scored_df = read_texts(spark, data_dir).select(
        "doc_id", in_fold(5, 0).alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out fifth."""
    labels_df = read_table(spark, data_dir, "labels").filter(~in_fold(5, 0))
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels_df)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversations after the minimum-cost edits that make user and assistant turns alternate."""
    return ConversationRepair.of(
        read_table(spark, data_dir, "conversations")
    ).repaired()


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to a 16-byte code, with its squared error, its label's total error, and a codebook hash."""
    compressed = compress_vectors(
        read_table(spark, data_dir, "embeddings"), carry=["vec_id", "label"]
    )
    # Wrap the label in a struct to make the join key null-safe.
    codes_df = compressed.codes.select(
        "row.vec_id", struct("row.label").alias("label"), "code", "error"
    )
    label_errors_df = materialize_as_table(
        codes_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.ravel())).encode()
    ).hexdigest()
    return broadcast_or_salted_join(codes_df, label_errors_df, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping each only in the document with the largest id."""
    docs_df = read_texts(spark, data_dir)
    deduped_df = apply_bitmaps(
        docs_df, build_keep_bitmaps(docs_df, LineDedupSettings(keep_largest_id=True))
    )
    return deduped_df.select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def _read_token_checksums(spark: SparkSession, store_dir: str) -> DataFrame:
    tokens_df = read_token_store(spark, store_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "shard"
    )
