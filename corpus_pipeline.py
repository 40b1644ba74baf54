"""From raw documents to training tokens: filter, deduplicate twice, decontaminate, encode.

    spark-submit corpus_pipeline.py /data/tables /data/tokens

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark`` tables.
Columns other than ``doc_id``, ``text`` and ``n_chars`` pass through unchanged. The first stage drops null and blank
texts; later stages keep any they receive, though near-deduplication keeps only one copy. Texts are processed without
truncation. Deduplication keeps all rows with the smallest ``doc_id``, and rows with a null id are never treated as
duplicates or as contaminated. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tunetally.llm.bpe import encode_texts
from tunetally.llm.decontamination import drop_contaminated
from tunetally.llm.jobs import build_quality_model, read_table
from tunetally.llm.quality import filter_quality_documents
from tunetally.llm.simhash import drop_near_duplicates
from tunetally.llm.suffix_dedup import remove_duplicate_substrings
from tunetally.llm.tasks import store
from tunetally.llm.tokenizer import Tokenizer
from tunetally.operators.decoding import with_columns_evaluated_once
from tunetally.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return filter_quality_documents(
        docs, build_quality_model(spark, sf_dir, read_table(spark, sf_dir, "documents"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates by SimHash fingerprint, keeping the smallest ``doc_id`` in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 50 bytes or more that occur in an earlier document, and drop documents this empties."""
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", struct("*").alias("row")), min_length=50
    )
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("kept_text").cast("long"))
    should_keep = (col("n_removed") == 0) | (col("kept_text") != "")
    return (
        with_columns_evaluated_once(deduped_df, row=row, is_left=should_keep)
        .filter("is_left")
        .select("row.*")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that leak a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` using the tokenizer in ``TOKENIZER_DIR``."""
    return encode_texts(docs, Tokenizer.load())


PIPELINE_STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_text),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``. Each result is written under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
