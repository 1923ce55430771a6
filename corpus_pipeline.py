"""Corpus pipeline: quality filtering, line and near-duplicate removal, decontamination and tokenisation.

Each stage takes the previous stage's output and the corpus directory containing the auxiliary tables.
All stages except the last preserve their input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from placewright import storage
from placewright.llm import bpe
from placewright.llm.decontamination import flag_contamination
from placewright.llm.jaccard import drop_near_duplicates
from placewright.llm.line_dedup import drop_repeated_lines
from placewright.llm.quality import fit_quality_model, score_quality
from placewright.llm.queries import (
    load_default_vocabulary,
    read_table,
    read_training_labels,
)


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except the text into a ``row`` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_metadata(packed: DataFrame) -> DataFrame:
    return packed.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by a classifier trained on ``labels.quality``.

    Null and empty texts are classified by the model's intercept. Duplicate rows get the same prediction.
    """
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    return _unpack_metadata(
        score_quality(_pack_metadata(docs), model).filter("predicted = 1")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents, and update ``n_chars`` if present.

    Documents that become blank are dropped. Those with no lines removed, such as null texts, are unchanged.
    """
    cleaned = drop_repeated_lines(_pack_metadata(docs)).filter(
        r"n_dropped = 0 OR text RLIKE r'\S'"
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_dropped") > 0, length).otherwise(col("row.n_chars"))
        cleaned = cleaned.withColumn("row", col("row").withField("n_chars", n_chars))
    return _unpack_metadata(cleaned)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Duplicate rows are reduced to one. Null texts and texts with no words do not match each other.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` question. Null and empty texts are always kept."""
    flagged = flag_contamination(
        _pack_metadata(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(flagged.filter("NOT contaminated"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and an encode/decode round-trip check for each row.

    Null text is encoded as an empty string.
    """
    return bpe.round_trip(docs, load_default_vocabulary()).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trip",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with storage.temporary_tables(spark) as keep_result:
        for _, stage in filter_stages:
            docs = storage.materialise(stage(spark, docs, sf_dir))
        return keep_result(final_stage(spark, docs, sf_dir))
