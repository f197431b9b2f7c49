"""Pipeline from raw documents to training shards: ``spark-submit corpus_pipeline.py TABLES TARGET``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Stages preserve row values and columns; the final
stage adds two columns. Null and duplicate handling follows each stage's operator, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from coverloom.llm import decontamination, language_id, mixing, near_dedup, sharding
from coverloom.llm.documents import ensure_parallelism, read_corpus_table
from coverloom.llm.queries import SOURCE_WEIGHTS
from coverloom.session import build_session, configure
from coverloom.sources.scratch import materialize, temporary_work_tables, new_work_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in ``lang``."""
    configure(spark)
    return language_id.drop_rejected(docs, language_id.fit_language_models(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near-duplicate texts, keeping the lowest-id row in each cluster."""
    configure(spark)
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.remove_contaminated_documents(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows (up to three times) to match the target source weights."""
    return mixing.mix(docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``. Duplicates share a shard, so one can be held out for testing."""
    return sharding.assign_shards(docs, sharding.equal_text_links(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    docs = read_corpus_table(spark, sf_dir)
    output_path = new_work_path(spark)
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_work_tables(spark):
        for _, stage in intermediate_stages:
            docs = ensure_parallelism(materialize(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir), output_path)


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run(build_session(), args.tables), args.target)


if __name__ == "__main__":
    main()
