"""Run each corpus operator with production settings on a directory containing one `<table>.parquet` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import quality, toxicity
from tillhouse.llm.convnet import ConvNet
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.embeddings import similar_vector_groups
from tillhouse.llm.language_model import fit_language_model, score_texts
from tillhouse.llm.mixing import assign_cyclic_weights, plan_mix
from tillhouse.llm.passages import find_repeated_passages
from tillhouse.llm.sharding import assign_shards, stored_size
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.tasks import encode_utf8

SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
FOLDS = 5
# Folds held out from training for model evaluation.
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def _in_fold(fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, location: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, location, "labels").filter(
        ~_in_fold(CLASSIFIER_TEST_FOLD)
    )
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, min_score: float, *extra_cols: Column
) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _in_fold(CLASSIFIER_TEST_FOLD).alias("held_out"),
        "score",
        predicted,
        *extra_cols,
    )


def _count_span_words(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def train_quality_classifier(spark: SparkSession, location: str) -> ConvNet:
    """Train the quality classifier on the labelled documents in `location`, excluding the test fold."""
    return quality.fit_quality(
        read_table(spark, location, "documents"),
        _read_training_labels(spark, location, "quality"),
    )


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Return the manifest for eight size-balanced shards, with each document's shard, slot, size and checksum.

    `grown_shard` is null because size-balanced shards are recomputed whenever the shard count changes.
    """
    metadata_cols = stored_size().alias("size"), F.crc32(encode_utf8()).alias(
        "text_crc32"
    )
    sharded = assign_shards(
        read_table(spark, location, "documents").select(
            "doc_id", "text", *metadata_cols
        ),
        SHARDS,
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's count of words matching benchmark text, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, location, "documents"),
        read_table(spark, location, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _count_span_words("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality score and whether it passes the quality filter."""
    scored = quality.score_quality(
        read_table(spark, location, "documents"),
        train_quality_classifier(spark, location),
    )
    return _select_predictions(scored, quality.MIN_SCORE)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's toxicity score, its number of toxic passages and their total word count."""
    docs = read_table(spark, location, "documents")
    scored = toxicity.score_toxicity(
        docs,
        toxicity.fit_toxicity(docs, _read_training_labels(spark, location, "toxic")),
    )
    passage_stats = F.size("passages").alias("n_passages"), _count_span_words(
        "passages"
    ).alias("passage_words")
    return _select_predictions(scored, toxicity.MIN_SCORE, *passage_stats)


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log10 probability under suffix-tree and unigram models, both trained on four folds."""
    docs = read_table(spark, location, "documents")
    held_out = _in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    columns = "n_tokens", "n_known", train_tokens, "base_score", "score", "mean_context"
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), *columns
    )


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's fingerprint and the smallest document id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, location, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2, 3 in order."""
    docs = read_table(spark, location, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is kept as the group's representative."""
    groups = similar_vector_groups(read_table(spark, location, "embeddings"))
    is_representative = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return groups.withColumns(
        {"component_id": F.col("component_id").cast("long"), "kept": is_representative}
    )


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Return passages of at least 50 words that are copied from earlier documents with few or no edits."""
    return find_repeated_passages(read_table(spark, location, "documents"))
