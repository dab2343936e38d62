"""Pipeline that transforms a table of raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the last preserve
their input columns. See each stage's operator for how it handles null, empty, very long and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.corpus import is_held_out, read_table
from tiffin.llm.language import fit_language_profiles
from tiffin.llm.packing import pack_documents
from tiffin.llm.secret_scan import redact_secrets
from tiffin.llm.settings import build_default_mixture, load_training_vocabulary
from tiffin.llm.simhash import drop_near_duplicates
from tiffin.session import start_session
from tiffin.sources.scratch import materialize, release


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no matching corpus language, and set ``lang`` to the predicted language."""
    return fit_language_profiles(docs.filter(~is_held_out())).keep_recognised(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. No rows are dropped, and documents without secrets are unchanged."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the domain, language and source weights. A document may be dropped, or appear once per epoch."""
    return build_default_mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token IDs, their checksum, and its sequence position."""
    return pack_documents(docs, load_training_vocabulary(spark)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory and retained until the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(stage_input)
    return docs


def main() -> None:
    """Prepare the documents of a data folder for training, and write the packed pieces as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--out", required=True, help="a new folder for the result")
    args = parser.parse_args()
    run(start_session("corpus-pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
