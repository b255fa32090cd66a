"""Test that each pipeline stage removes only the documents it is meant to filter out."""

import random
import shutil
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run, run_with_checkpoints
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.queries import read_table
from tillhouse.sources.scratch import materialize

CLEAN = range(60)
JUNK = range(60, 80)
COPIES = range(80, 120)
LEAKS = range(120, 125)


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with low-quality, duplicate and benchmark-contaminated texts and return its path."""
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    question = prose(rng, 15)
    texts = [prose(rng, rng.randint(20, 200) if doc_id else 5000) for doc_id in CLEAN]
    texts += [prose(rng, 80).replace(" ", "### ") for _ in JUNK]
    texts += [texts[0] + " again" * (doc_id % 2) for doc_id in COPIES]
    texts += [f"{prose(rng, 90)} {question}" for _ in LEAKS]
    docs = make_documents_df(
        spark,
        [(doc_id, text, f"source{doc_id % 3}") for doc_id, text in enumerate(texts)],
    )
    labels_df = docs.select(
        "doc_id", (~F.col("doc_id").isin(*JUNK)).cast("int").alias("quality")
    )
    benchmark_df = make_documents_df(spark, [(1, question)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    for name, df in {
        "documents": docs,
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_stages_keep_expected_documents_and_match_full_run(spark, location):
    docs = input_df = read_table(spark, location, "documents")
    ids_by_stage, schemas = [], []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, location))
        ids_by_stage.append(
            [doc_id for [doc_id] in collect_sorted_rows(docs, "doc_id")]
        )
        schemas.append(docs.dtypes)
    filtered, deduplicated, decontaminated, mixed, sharded = ids_by_stage
    assert (filtered, deduplicated, decontaminated) == (
        [*CLEAN, *COPIES, *LEAKS],
        [*CLEAN, *LEAKS],
        [*CLEAN],
    )
    assert (
        set(mixed) < set(decontaminated)
        and max(Counter(mixed).values()) == 3
        and sharded == mixed
    )
    assert schemas == [input_df.dtypes] * 4 + [
        [*input_df.dtypes, ("shard", "int"), ("slot", "bigint")]
    ]
    assert collect_sorted_rows(run(spark, location)) == collect_sorted_rows(docs)


def test_failed_run_resumes_from_last_checkpoint(spark, location, tmp_path):
    input_dir = tmp_path / "tables"
    checkpoint_dir = tmp_path / "stages"
    shutil.copytree(
        location, input_dir, ignore=shutil.ignore_patterns("benchmark.parquet")
    )
    with pytest.raises(AnalysisException, match="benchmark"):
        run_with_checkpoints(spark, str(input_dir), str(checkpoint_dir))
    # Simulate an attempt that crashed mid-write.
    (checkpoint_dir / "decontamination" / "0").mkdir(parents=True)
    (checkpoint_dir / "decontamination" / "0" / "part-0.parquet").write_text(
        "half a file"
    )

    shutil.copytree(f"{location}/benchmark.parquet", input_dir / "benchmark.parquet")
    output_ids = {
        doc_id
        for [doc_id] in collect_sorted_rows(
            run_with_checkpoints(spark, str(input_dir), str(checkpoint_dir)), "doc_id"
        )
    }
    assert output_ids and output_ids < set(CLEAN)
    assert [
        len(list((checkpoint_dir / name).glob("*/_SUCCESS"))) for name, _ in STAGES
    ] == [1] * 5


@pytest.mark.parametrize("stage", dict(STAGES))
def test_edge_case_rows_are_unchanged_or_dropped(spark, location, stage):
    docs = make_documents_df(spark, make_edge_case_rows())
    result_df = materialize(
        dict(STAGES)[stage](spark, with_clashing_columns(docs), location)
    )
    assert set(collect_sorted_rows(result_df, *docs.columns)) <= set(
        collect_sorted_rows(docs)
    )
    assert_clashing_columns_kept(result_df)


def test_empty_corpus_returns_no_rows(spark, location, tmp_path):
    for name in ("labels.parquet", "benchmark.parquet"):
        shutil.copytree(f"{location}/{name}", tmp_path / name)
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
