"""From raw documents to a training stream: filter, deduplicate, decontaminate and mix.

Each stage takes the previous stage's output and the corpus directory, which holds the labels and
benchmark tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.groups import join_by_document
from tallyhouse.llm.jobs import curriculum_of, quality_classifier_of
from tallyhouse.llm.simhash import near_duplicates
from tallyhouse.llm.suffix_dedup import remove_repeats
from tallyhouse.llm.words import WORD
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty."""
    classifier = quality_classifier_of(docs, Archive(spark, sf_dir).table("labels"))
    return (
        classifier.score(_wrap_in_struct(docs))
        .filter(F.col("predicted") == 1)
        .select("row.*")
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the document with the smallest ID.

    Null and blank texts count as duplicates of each other. Rows with a null ID are kept.
    """
    clusters = near_duplicates(docs, shingle_words=4, max_distance=4)
    is_duplicate = F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copy")
    doc_stats = (
        clusters.dropna()
        .groupBy("doc_id")
        .agg(is_duplicate, F.count("*").alias("rows"))
    )
    duplicates = materialize(doc_stats.filter(F.col("copy") | (F.col("rows") > 1)))
    unique_docs = join_by_document(docs, duplicates.select("doc_id"), "anti")
    repeated_ids = duplicates.filter(~F.col("copy")).select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    deduplicated = join_by_document(docs, repeated_ids, "semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return unique_docs.unionByName(deduplicated)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 50+ words, and drop documents emptied as a result."""
    cleaned = remove_repeats(_wrap_in_struct(docs), min_words=50)
    is_unchanged = F.col("removed_words") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    filtered = cleaned.filter(is_unchanged | F.col("text").rlike(WORD))
    return filtered.select(updated_row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with a null ID or text are kept."""
    return decontaminate(docs, Archive(spark, sf_dir).table("benchmark"))


def mix_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sample, in training order. Documents with no words are never sampled."""
    return curriculum_of(docs).stream()


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory, materializing intermediate results as Parquet."""
    docs = Archive(spark, sf_dir).table("documents")
    *filter_stages, (_, mix_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return mix_stage(spark, docs, sf_dir)


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that operator output columns can't overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
