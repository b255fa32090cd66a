"""Check that corpus queries expressible in SQL match their SQL equivalents."""

import pytest

from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.llm.test_embeddings import generate_clustered_vectors, make_embeddings_df
from tests.support import assert_matches_sql
from tillhouse.llm import queries, sql


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory) -> str:
    """Write synthetic tables: edge-case documents, an overlapping benchmark, and clustered and invalid vectors."""
    data_dir = tmp_path_factory.mktemp("odd")
    rows = make_edge_case_rows()
    items = [
        (9, rows[4][1].upper()),
        (10, rows[4][1][:90]),
        (None, rows[6][1]),
        (3, "İ, 字!"),
        (4, None),
        (5, "?"),
    ]
    vectors = [
        *generate_clustered_vectors(8, 300).tolist(),
        None,
        [0] * 8,
        [1] * 7 + [None],
        [float("nan")] * 8,
    ]
    tables = {
        "documents": make_documents_df(spark, rows),
        "benchmark": make_documents_df(spark, items).withColumnRenamed(
            "doc_id", "item_id"
        ),
        "embeddings": make_embeddings_df(spark, range(len(vectors)), vectors),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(params=["sample", "odd"])
def location(request, test_data, odd_tables) -> str:
    return odd_tables if request.param == "odd" else str(test_data / "sf0.01")


def test_benchmark_contamination_matches_sql(spark, location):
    assert_matches_sql(
        queries.benchmark_contamination(spark, location),
        location,
        sql.BENCHMARK_CONTAMINATION,
    )


def test_embedding_groups_match_sql(spark, location):
    assert_matches_sql(
        queries.embedding_groups(spark, location), location, sql.EMBEDDING_GROUPS
    )
