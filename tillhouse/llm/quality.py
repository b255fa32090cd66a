"""Document quality scoring with a byte-level convolutional network."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.convnet import ConvNet, train
from tillhouse.llm.examples import sample_labelled_docs
from tillhouse.llm.tasks import map_texts, encode_utf8
from tillhouse.sources.scratch import materialize

MIN_SCORE = 0.3


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    max_example_bytes: int = 32 << 20,
    steps: int = 600,
    seed: int = 0,
) -> ConvNet:
    """Train the classifier on `labels` (`doc_id`, and `label` 1 for good or 0 for bad). Text is the only feature.

    Training uses a seeded sample of at most `max_examples` whole documents, totalling at most `max_example_bytes`.
    Invalid labels are ignored (see `sample_labelled_docs`). Unless both classes are present, every text gets the same
    score: the smoothed fraction of good examples, or 0.5 if the sample is empty.
    """
    sampled = sample_labelled_docs(docs, labels, max_examples, seed).withColumn(
        "size", F.octet_length("text")
    )
    examples = materialize(sampled.filter(F.col("size") <= max_example_bytes))
    # Send only ids and sizes through the single-partition window, since the texts may still far exceed the byte limit.
    cumulative_bytes = (
        F.sum("size").over(Window.orderBy("draw", "doc_id")).alias("used")
    )
    within_budget = examples.select("doc_id", cumulative_bytes).filter(
        F.col("used") <= max_example_bytes
    )
    train_df = examples.join(F.broadcast(within_budget), "doc_id", "left_semi")
    train_table = (
        train_df.select("draw", "label", encode_utf8().alias("text"))
        .toArrow()
        .sort_by("draw")
    )
    return train(
        train_table["text"].to_pylist(), train_table["label"].to_numpy(), steps, seed
    )


def score_quality(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Add a `score` column with the probability that the document is high quality.

    Texts of any length are read in full, a few chunks at a time, without a shuffle. Null text is scored as empty text.
    Rows are scored independently of their ids, and empty input produces empty output. An existing `score` is replaced.
    """
    return docs.withColumn("score", _score_column(model))


def filter_by_quality(
    docs: DataFrame, model: ConvNet, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents whose `score_quality` score is at least `min_score`, leaving their columns unchanged."""
    return docs.filter(_score_column(model) >= min_score)


def _score_column(model: ConvNet) -> Column:
    return map_texts(model.probabilities, "double")
