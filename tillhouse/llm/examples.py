"""Sample labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import encode_utf8
from tillhouse.operators.ranking import first_per_key


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return `doc_id`, `label`, the full `text` and a random sort key `draw` for up to `max_examples` documents.

    `labels_df` must have `doc_id` and `label` columns. Labels other than 0 and 1, conflicting labels and labels with no
    matching document are ignored. Documents are deduplicated by id, keeping the text that sorts first. Only the sampled
    ids are broadcast, so no text outside the sample is shuffled.
    """
    sampled_labels_df = (
        labels_df.select("doc_id", F.col("label").cast("double"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .select(
            "doc_id",
            F.col("label").cast("int"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        )
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    texts_df = docs_df.select("doc_id", encode_utf8().cast("string").alias("text"))
    return first_per_key(
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id"), ["doc_id"], ["text"]
    )
