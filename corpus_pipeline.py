"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last preserve the `documents` schema. Intermediate results are materialized as Parquet in the
shared folder, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from keepsight.core.runtime import materialize, new_scratch_path
from keepsight.llm.decontamination import find_contamination
from keepsight.llm.mixing import mix_sources
from keepsight.llm.queries import (
    MIXTURE,
    compute_stored_token_checksums,
    with_languages,
)
from keepsight.llm.simhash import drop_near_duplicates
from keepsight.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not match any language labelled in the corpus."""
    language_df = with_languages(
        docs.select("doc_id", "text", "lang", struct("*").alias("document"))
    )
    return language_df.filter(~col("rejected")).select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicate rows and keep the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    nested_df = docs.select("text", struct("*").alias("document"))
    contamination_df = find_contamination(
        nested_df, read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter(~col("contaminated")).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Upsampled rows keep their id."""
    return mix_sources(docs, MIXTURE)


def store_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write each row's token ids, to a scratch path by default, and return each row's location and checksum."""
    return compute_stored_token_checksums(
        docs, token_folder or new_scratch_path(spark, "tokens")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("token_output", store_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Pass `token_folder` to persist the token store.

    If any stage filters out every document, the token store and the result are empty.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, output_stage) = STAGES
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return output_stage(spark, docs, sf_dir, token_folder)
