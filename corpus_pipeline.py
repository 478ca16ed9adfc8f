"""Pipeline that converts raw documents into token files for language model training.

Each stage takes the Spark session, the output of the previous stage, and the data directory
containing ``labels`` and ``benchmark``. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from couponworks.cli import SESSION_SETTINGS
from couponworks.llm import decontamination, mixing, near_duplicates, queries
from couponworks.llm.tables import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows whose text fails the quality classifier. Null text is treated as empty."""
    return queries.quality_model(spark, sf_dir, docs).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per near-duplicate group.

    Documents with no words are not considered duplicates, and rows with null IDs are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Rows with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row 0 to 3 times to match the source weights. Null counts as a source."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, and return their locations in the token files.

    Null text is treated as empty.
    """
    return queries.write_and_digest_tokens(docs, folder)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Token files are written to ``token_dir``, which must be new, or by default to the shared
    directory.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(write_stage(spark, docs, sf_dir, token_dir))


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "data", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("out", help="a new folder for the token files")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName(parser.prog)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    result_df = run(spark, args.data, args.out)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
