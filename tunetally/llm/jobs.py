"""Predefined jobs that run the operators on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). The reports
contain counts and checksums, so results can be compared across runs or tools without copying the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tunetally.llm.bpe import decode_tokens, encode_texts
from tunetally.llm.chunk_dedup import remove_duplicate_chunks
from tunetally.llm.decontamination import find_leaks, flag_contaminated
from tunetally.llm.language import identify_language, train_language_model
from tunetally.llm.neighbours import quantize, top_inner_products
from tunetally.llm.quality import QualityModel, score_quality, train_quality_model
from tunetally.llm.simhash import near_duplicate_groups
from tunetally.llm.suffix_dedup import remove_duplicate_substrings
from tunetally.llm.tokenizer import Tokenizer

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def build_quality_model(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> QualityModel | None:
    """Train a quality model on the labelled ``docs``, excluding the holdout set."""
    return train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Return each document's quality score and whether it meets ``threshold``."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scored = score_quality(docs, build_quality_model(spark, data_dir, docs))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; return removal stats and a checksum of the rest."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        *_removal_stats_columns(), sha2("kept_bytes", 256).alias("kept_sha256")
    )


def duplicate_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen chunks and return each document's remaining text and removed spans."""
    deduplicated = remove_duplicate_chunks(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        *_removal_stats_columns(), "removed_spans", col("kept_text").alias("text")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the ids of the benchmark items it leaks."""
    docs = read_table(spark, data_dir, "documents")
    flagged = flag_contaminated(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        size("item_ids").alias("n_items"),
        "item_ids",
        "overlap",
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokenizer = Tokenizer.load(tokenizer_file)
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"), tokenizer, packed=True
    )
    return decode_tokens(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2(col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def _removal_stats_columns() -> list[Column | str]:
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return [
        "doc_id",
        n_bytes,
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
    ]
