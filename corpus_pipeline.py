"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
All stages except the last preserve the input columns, regardless of their names. Null text is
treated as empty, text is never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER NEW_SHARD_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pairgauge.llm.decontamination import drop_contaminated
from pairgauge.llm.mixing import MixTarget, sample_mix
from pairgauge.llm.queries import NUM_SHARDS, toxicity_model
from pairgauge.llm.sharding import assign_shards, write_shards
from pairgauge.llm.similarity import drop_near_duplicates
from pairgauge.llm.toxicity import drop_toxic
from pairgauge.session import create_session
from pairgauge.sources.storage import materialize, scratch_scope
from pairgauge.sources.tables import read_table

# Upsampling would undo deduplication, so large sources are downsampled instead.
# Reweighting may drop at most 20% of the tokens.
MIX_TARGET = MixTarget(evenness=0.75, max_epochs=1.0, volume=0.8, fill=True)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, preferring the lowest non-null id."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample just enough to balance tokens across sources, treating null as its own source."""
    return sample_mix(docs, MIX_TARGET)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard``, ``slot``, ``size`` and ``group_key`` columns."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline, write the shards and clean up the intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args(argv)
    spark = create_session()
    with scratch_scope(spark):
        write_shards(run(spark, options.data_dir), options.output)


if __name__ == "__main__":
    main()
