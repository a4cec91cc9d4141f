"""From raw documents to packed training sequences: filter, remove repeated lines and near copies, mix, and pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents`` and
``labels``. All stages but the last preserve the document schema, so each can be rerun or inspected independently.
Every stage accepts texts of any length and extra columns of any name, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from contactweave.llm import line_dedup, mixing, packing, quality, queries, simhash
from contactweave.llm.steps import stored
from contactweave.plans import load_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop low-quality documents.

    Null text is treated as empty, and duplicate rows get the same prediction. With no labels, all documents are kept.
    """
    return quality.keep_good_documents(
        docs, queries.train_quality_classifier(docs, sf_dir)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence in each group of duplicate or near-duplicate lines.

    Every row is kept, even if its text becomes empty. Null text stays null, and duplicate rows get the same result.
    """
    return queries.with_char_count(line_dedup.drop_duplicate_lines(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates.

    Documents are ordered by ``doc_id``, nulls last. Null and empty texts form one group, and duplicate rows are
    reduced to one.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled documents keep their ids.

    A null source is treated as its own source, duplicate rows count separately, and documents with no words are dropped.
    """
    return queries.with_char_count(mixing.apply_mix(docs, queries.build_mix_plan(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk, with its assigned sequence and its offset in that sequence.

    Every row is packed, even if its id is null or duplicated. Null or empty text yields only the end-of-text token.
    """
    return packing.pack(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage reads the previous one's output from shared storage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    packing.assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
