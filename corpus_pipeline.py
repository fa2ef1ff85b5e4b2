"""Build a tokenised training mix from raw documents.

    spark-submit corpus_pipeline.py DATASET OUTPUT

Each stage consumes the previous stage's output. Results are materialized to shared storage and read
back, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fivestack.llm import bpe, language, mixing, near_duplicates, quality
from fivestack.llm.tables import filter_training_rows, load
from fivestack.session import build_session
from fivestack.sources.scratch import Steps


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select operator inputs, preserving all columns in a ``row`` struct to avoid name clashes."""
    return docs.select("doc_id", "source", "text", F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those rejected by a classifier trained on ``labels``.

    Each row is scored on its full text only. Without labels, every text containing words is kept.
    """
    model = quality.fit_quality_model(
        docs, filter_training_rows(load(spark, sf_dir, "labels"))
    )
    return (
        quality.score_quality(_wrap_rows(docs), model)
        .filter("predicted = 1")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or score below the threshold for every corpus language.

    A row's own ``lang``, null or not, is ignored when scoring it. If no row has a language label,
    every text containing a letter is kept.
    """
    if not (languages := language.fit_languages(filter_training_rows(docs))):
        return docs.filter(language.has_letter())
    scored_df = language.identify_languages(_wrap_rows(docs), languages)
    return scored_df.filter(F.col("score") >= language.MIN_SCORE).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest id.

    Identical rows are kept once. Null or blank texts never match others, and null ids sort last.
    """
    return near_duplicates.drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count.

    Null is treated as its own source, and sources with no words are dropped.
    """
    return mixing.mix_sources(_wrap_rows(docs)).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``n_tokens`` and ``token_ids``, treating null text as empty."""
    return bpe.encode(docs, bpe.load_vocabulary())


# Every stage passes extra columns through, regardless of name, and returns no rows for empty input.
STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("mixing", balance_sources),
    ("tokenising", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's ``documents``."""
    docs = load(spark, sf_dir, "documents")
    checkpoints = Steps("corpus")
    for _, stage in STAGES:
        docs = checkpoints.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenise a corpus."
    )
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenised documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
