"""Helpers for building small test corpora. All words, including junk and insults, are synthetic test data."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ke li mo nu ra se ti vo wu an er in on ul és".split()

# Column names that may collide with operators' output or intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "Score",
        "size",
        "count",
        "key",
        "row",
        "node",
        "group",
        "label",
        "spans",
        "items",
        "weight",
        "origin",
    ),
    *(
        "_key",
        "_range",
        "_draw",
        "_lot",
        "_plan",
        "_row",
        "_identity",
        "_findings",
        "_fields",
        "_spans",
        "_edited",
    ),
    *("start", "file", "directory", "own", "vector", "id", "_salt", "_hot", "odd.name"),
)


def prose(chance: random.Random, words: int) -> str:
    return " ".join(
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    )
    full_rows = [
        (*(*row, "web")[:3], None if row[1] is None else len(row[1])) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in full_rows], schema
        )
    )


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    columns = list(zip(*rows)) or [(), ()]
    return spark.createDataFrame(
        pa.table(
            [pa.array(values, pa.int64()) for values in columns], ["doc_id", "label"]
        )
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and a duplicate id."""
    rng = random.Random(0)
    duplicate_row = (-5, prose(rng, 70), "web")
    return [
        (-1, None, "web"),
        (-2, "", None),
        (-3, " \t\n", "books"),
        (-4, prose(rng, 250_000), "books"),
        duplicate_row,
        duplicate_row,
        (-5, prose(rng, 60), None),
        (None, prose(rng, 30), "web"),
        (None, None, None),
        (2**63 - 1, "Ünïcode İ 字 \x00 🙂", ""),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_kept(result_df: DataFrame, *replaced_columns: str) -> None:
    row = result_df.first().asDict()
    assert all(
        row[name] == name for name in CLASHING_COLUMNS if name not in replaced_columns
    )
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        pattern, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
