"""Queries that run each corpus operator with its production settings on a full table from a Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactweave.llm import (
    line_dedup,
    main_text,
    mixing,
    packing,
    quality,
    simhash,
    token_counts,
    token_files,
)
from contactweave.llm.byte_network import ByteNetwork
from contactweave.llm.encoding import Encoder, resolve_tokenizer_path
from contactweave.llm.pivot_search import PivotIndex, quantise
from contactweave.plans import load_table
from contactweave.scratch import new_scratch_folder

TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
PACKED_END_ID, STORED_END_ID = 0, 1
VECTOR_SCALE, QUERY_STEP, NEIGHBOURS = 256, 50, 5
SOURCE_WEIGHTS = (1, 2, 3)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks = build_training_pieces(load_table(spark, data_dir, "documents"))
    return packing.pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding, excluding self-matches."""
    vectors = load_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", VECTOR_SCALE).alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each crawled page."""
    pages = main_text.with_main_text(load_table(spark, data_dir, "pages"))
    return with_char_count(pages.select("page_id", "url", "text"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum document id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(load_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's position and checksum."""
    folder = new_scratch_folder(spark)
    token_files.write_token_files(
        load_table(spark, data_dir, "documents"),
        folder,
        _load_encoder(spark),
        STORED_END_ID,
    )
    return (
        token_files.read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return with_char_count(
        line_dedup.drop_duplicate_lines(load_table(spark, data_dir, "documents"))
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix the same size as the corpus."""
    return (
        build_mix_plan(load_table(spark, data_dir, "documents"))
        .withColumn("source", F.col("key.source"))
        .drop("key")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    documents = load_table(spark, data_dir, "documents")
    score = quality.quality_score(train_quality_classifier(documents, data_dir), "text")
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's token length histogram, with the quantile and truncated token total for each length."""
    return token_counts.length_histogram(
        load_table(spark, data_dir, "documents"), _load_encoder(spark)
    )


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into chunks that fit in a training sequence, each with its token ids and their checksum."""
    chunks = packing.encode_and_split_documents(
        documents, _load_encoder(documents.sparkSession), SEQUENCE_TOKENS, PACKED_END_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def build_mix_plan(documents: DataFrame) -> DataFrame:
    """Build a mix plan that assigns ``SOURCE_WEIGHTS`` round-robin to the sources, ordered by name."""
    return mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )


def train_quality_classifier(documents: DataFrame, data_dir: str) -> ByteNetwork:
    """Train a classifier on the quality labels in ``data_dir``, holding out a third of them."""
    labels = load_table(documents.sparkSession, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return quality.train_classifier(
        documents, labels.selectExpr("doc_id", "quality as label")
    )


def with_char_count(documents: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the current length of ``text`` in code points."""
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _load_encoder(spark: SparkSession) -> Encoder:
    return Encoder(spark, resolve_tokenizer_path(TOKENIZER_FILENAME))
