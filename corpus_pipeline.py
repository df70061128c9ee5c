"""Build training sequences from raw documents: filter, deduplicate and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet``. Each stage reads the previous stage's full output from
Parquet in the session's shared directory, so losing an executor never reruns a completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.exact_dedup import drop_exact_duplicates
from ebbtide.llm.jaccard_join import drop_near_duplicates
from ebbtide.llm.language_id import filter_by_language, train_language_model
from ebbtide.llm.quality import filter_by_quality
from ebbtide.llm.queries import read_table, build_training_sequences
from ebbtide.session import new_scratch_path, get_or_create_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and outliers within each language and source.

    Null or empty texts are dropped. A null language or source is treated as its own group, and
    duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not predominantly in one of the corpus's labeled languages.

    Texts that are null, empty or have no letters are dropped. Unlabeled rows are classified as
    usual, and duplicate rows get the same result. If the corpus has no labels, all rows are kept.
    """
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id.

    Null text is treated as empty, null ids sort lowest, and only one row is kept on a tie.
    """
    return drop_exact_duplicates(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Rows with no words or a null id never match. Rows sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of token ids, each with a checksum.

    A null or empty text yields only the end token. Rows with null or duplicate ids are all packed.
    """
    return build_training_sequences(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the documents in ``sf_dir``.

    Every stage reads full texts of any length and returns an empty result for empty input.
    Extra columns, regardless of name, pass through unchanged until packing, which ignores them.
    """
    scratch_dir = new_scratch_path(spark)
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    run(get_or_create_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
