"""Detect exact and near-duplicate passages from earlier documents using seed-chain-align."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.alignment import align
from tillhouse.llm.arrays import change_mask
from tillhouse.llm.chaining import Match, build_chains
from tillhouse.llm.columns import unique_column_names, with_text
from tillhouse.llm.seeds import minimizers, minimizers_per_window
from tillhouse.llm.tasks import map_texts, iter_chunks, encode_utf8, rebatch_by_key
from tillhouse.llm.words import WHITESPACE_TOKENIZER, shingle_hashes
from tillhouse.operators.keys import prefilter_by_keys
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.reshape import union_by_name
from tillhouse.sources.scratch import materialize

# Alignment fetches texts in pages of this many words, encoded as 32-bit hashes.
PAGE_WORDS = 64
# Repetitive text produces the same seed many times, so keep one occurrence per block of this many words.
STUTTER_WORDS = 32
_PASSAGE_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in (
            "doc_id",
            "start",
            "end",
            "source_doc_id",
            "source_start",
            "source_end",
            "edits",
        )
    }
    | {"identity": pa.float64()}
)
_CHAIN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_doc_id": pa.int64(),
        "matches": pa.list_(pa.struct({name: pa.int64() for name in Match._fields})),
    }
)


@dataclass(frozen=True)
class PassageRules:
    """Detection thresholds: a passage needs at least `min_words` words and `min_identity` identity with its source.

    Short seeds of `seed_words` detect edited passages: every exact match of `run_words` contains one. Every exact match
    of `min_words` contains a long seed, which identifies the source even if all short seeds occur in older documents.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    run_words: int = 12
    long_seed_words: int = 20

    def __post_init__(self):
        if not 0 < self.seed_words <= self.run_words:
            raise ValueError("a short seed must fit its run")
        if not 2 * self.seed_words <= self.long_seed_words <= self.min_words:
            raise ValueError(
                "a long seed must fit a passage and be worth two short ones"
            )


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per passage that a document repeats from a source document with a smaller id.

    The columns are `doc_id`, `start`, `end`, `source_doc_id`, `source_start`, `source_end`, `edits` and `identity`.
    Positions are zero-based offsets of whitespace-delimited words, and ASCII letters are lowercased. Passages in a
    document may overlap, but none is contained in another from the same source.

    Each seed occurrence is joined to the seed's first occurrence in the corpus, so a passage in n documents yields
    n - 1 rows rather than all pairs. Matches between two documents are chained, and chains with at least two seeds'
    worth of words are aligned with their context. An edited passage is found if two of its seeds are intact and
    resolve to its source. Seeds can resolve to the wrong source when a passage is made up of older, shorter quotations,
    so if a long seed yields no passage, a second pass uses the full `min_words` runs around it as seeds. Every exact
    match of that length is therefore either reported or shares `long_seed_words` words with a reported passage.

    Null and short texts have no passages, and repeats within a document are ignored. Rows with a null id are dropped.
    Rows with the same id are deduplicated, keeping the one whose text sorts first. Other input columns are ignored, and
    empty input produces empty output.
    """
    texts = _deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text")
    ).dropna(subset="doc_id")
    texts = texts.select("doc_id", encode_utf8().alias("text"))
    shared_seeds = materialize(_find_shared_seeds(texts, rules))
    anchors = _build_anchors(
        shared_seeds,
        F.when(_is_long_seed(), rules.long_seed_words).otherwise(rules.seed_words),
    )
    passages = materialize(_chain_and_align(anchors, texts, rules))
    unmatched = materialize(
        _filter_uncovered_anchors(anchors.where(_is_long_seed()), passages)
        .select("seed")
        .distinct()
    )
    runs = _build_anchors(
        materialize(_expand_seeds_to_runs(shared_seeds, unmatched, texts, rules)),
        F.lit(rules.min_words),
    )
    uncovered_runs = materialize(
        _prune_redundant_anchors(
            _filter_uncovered_anchors(runs, passages), rules.min_words
        )
    )
    if not uncovered_runs.isEmpty():
        passages = passages.union(_chain_and_align(uncovered_runs, texts, rules))
    pair_window = Window.partitionBy("doc_id", "source_doc_id").orderBy(
        "start", F.desc("end"), "edits", "source_start"
    )
    prev_max_end = F.max("end").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("covered", F.coalesce(prev_max_end, F.lit(0)))
        .where("end > covered")
        .drop("covered")
    )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Replace each passage found by `find_repeated_passages` with an ellipsis, keeping first occurrences.

    Rows with a null id pass through unchanged. For duplicate ids, only the row that was searched is returned.
    """
    docs = _deduplicate_by_id(docs)
    [spans_col] = unique_column_names(docs, "spans")
    passages = find_repeated_passages(docs, rules)
    doc_spans = materialize(
        passages.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias(spans_col)
        )
    )
    with_spans = docs.dropna(subset="doc_id").join(doc_spans, "doc_id", "left")
    cleaned = with_text(
        with_spans, WHITESPACE_TOKENIZER.cut(F.col("text"), F.col(spans_col))
    ).drop(spans_col)
    return docs.where(F.isnull("doc_id")).unionByName(cleaned)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null id. Only duplicates have their texts compared; without any, no text is shuffled."""
    dup_ids = materialize(
        docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .drop("count")
    )
    if dup_ids.isEmpty():
        return docs
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    order_by = [
        F.asc_nulls_last("row.text"),
        F.col("row").dropFields("text").cast("string"),
    ]
    deduplicated = first_per_key(
        packed.join(dup_ids, "doc_id", "left_semi"), ["doc_id"], order_by
    )
    return (
        packed.join(dup_ids, "doc_id", "left_anti").union(deduplicated).select("row.*")
    )


def _map_rows(
    df: DataFrame, func: Callable[..., Iterator[list[tuple]]], schema: pa.Schema
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields lists of tuples."""

    def to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in func(batches):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    return df.mapInArrow(to_batches, from_arrow_schema(schema))


def _find_shared_seeds(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return `seed`, `doc_id` and `start` for every occurrence of a repeated seed, using a single shuffle.

    Each batch emits a seed's first occurrence with salt 0 for counting. Seeds that repeat within a batch are known to
    be shared, so all their occurrences are salted. This avoids skew even for a seed in a third of all documents.
    """

    def emit_salted_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = pd.concat(
                [
                    _extract_seeds(*chunk, rules)
                    for chunk in iter_chunks(batch["text"], batch["doc_id"])
                ]
            )
            first_seen = seeds.drop_duplicates("seed")
            duplicates = seeds[seeds["seed"].duplicated(keep=False)]
            for salted in first_seen.assign(salt=0), duplicates.assign(
                salt=pd.factorize(duplicates["doc_id"])[0] + 1
            ):
                yield from pa.Table.from_pandas(
                    salted, preserve_index=False
                ).to_batches(1 << 16)

    occurrences = texts.mapInArrow(
        emit_salted_seeds, "seed bigint, doc_id bigint, start bigint, salt bigint"
    )
    with_counts = occurrences.withColumn(
        "occurrences", F.count("*").over(Window.partitionBy("seed", "salt"))
    )
    return with_counts.where((F.col("occurrences") > 1) | (F.col("salt") > 0)).select(
        "seed", "doc_id", "start"
    )


def _extract_seeds(
    texts: list[bytes], doc_ids: list[int], rules: PassageRules
) -> pd.DataFrame:
    """Extract short and long seeds from the texts. The lowest bit is set for long seeds.

    A seed that repeats within a document resolves to its first occurrence in the source. It is therefore also emitted
    combined with the offset from its own first occurrence, so copies of repetitive text match on the correct diagonal.
    """
    words, bounds = WHITESPACE_TOKENIZER.encode(texts)
    short_starts, short_seeds = minimizers(
        words, bounds, rules.seed_words, rules.run_words
    )
    long_starts, long_seeds = minimizers(
        words, bounds, rules.long_seed_words, rules.min_words
    )
    starts = np.concatenate([short_starts, long_starts])
    seeds = np.concatenate([short_seeds & ~1, long_seeds | 1])
    doc_idx = np.searchsorted(bounds, starts, side="right") - 1
    offsets = (
        starts
        - pd.Series(starts)
        .groupby(seeds + 2 * doc_idx, sort=False)
        .transform("min")
        .to_numpy()
    )
    keep_mask = ~pd.Index(seeds + 2 * (starts - offsets % STUTTER_WORDS)).duplicated()
    pdf = pd.DataFrame(
        {
            "seed": seeds,
            "doc_id": np.array(doc_ids, np.int64)[doc_idx],
            "start": starts - bounds[doc_idx],
        }
    )
    return pd.concat(
        [
            pdf[keep_mask],
            pdf.assign(seed=seeds + 2 * offsets)[keep_mask & (offsets > 0)],
        ]
    )


def _is_long_seed() -> Column:
    return F.col("seed").bitwiseAND(1) == 1


def _build_anchors(occurrences: DataFrame, seed_words: Column) -> DataFrame:
    """Join each seed occurrence to its first occurrence. `shift` is the position in the source minus `start`."""
    first_occurrence = F.min(F.struct("doc_id", "start")).alias("first")
    seed_stats = occurrences.groupBy("seed").agg(
        first_occurrence, F.max("doc_id").alias("last_doc_id")
    )
    seed_sources = materialize(
        seed_stats.where("first.doc_id < last_doc_id").drop("last_doc_id")
    )
    joined = lookup_join(
        occurrences, {"seed": seed_sources}, spread_by="doc_id", how="inner"
    )
    return joined.where(F.col("first.doc_id") < F.col("doc_id")).select(
        "seed",
        "doc_id",
        F.col("first.doc_id").alias("source_doc_id"),
        (F.col("first.start") - F.col("start")).alias("shift"),
        "start",
        seed_words.alias("words"),
    )


def _filter_uncovered_anchors(anchors: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the anchors that are not contained in any passage of their document."""
    intervals = union_by_name([anchors, passages.select("doc_id", "start", "end")])
    max_end = F.coalesce(
        F.max("end").over(Window.partitionBy("doc_id").orderBy("start")), F.lit(0)
    )
    return (
        intervals.withColumn("reach", max_end)
        .where("start + words > reach")
        .select(*anchors.columns)
    )


def _prune_redundant_anchors(anchors: DataFrame, anchor_words: int) -> DataFrame:
    """Keep the first and last anchor in each block of `anchor_words`, preserving coverage for anchors of that length.

    In repetitive text every anchor has its own diagonal, which would otherwise produce one chain per word.
    """
    start = F.col("start")
    block_window = Window.partitionBy("doc_id", F.floor(start / anchor_words))
    is_outermost = start.isin(
        F.min(start).over(block_window), F.max(start).over(block_window)
    )
    return (
        anchors.withColumn("is_outermost", is_outermost)
        .where("is_outermost")
        .drop("is_outermost")
    )


def _expand_seeds_to_runs(
    shared_seeds: DataFrame, seeds: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return `seed`, `doc_id` and `start` for every run of `min_words` whose minimizer is one of the long `seeds`."""

    def find_runs(text: bytes, target_seeds: list[int]) -> list[tuple[int, int]]:
        words, _ = WHITESPACE_TOKENIZER.encode([text])
        starts = np.flatnonzero(
            np.isin(
                minimizers_per_window(words, rules.long_seed_words, rules.min_words)
                | 1,
                target_seeds,
            )
        )
        return list(
            zip(
                shingle_hashes(words, rules.min_words)[starts].tolist(), starts.tolist()
            )
        )

    occurrences = lookup_join(
        shared_seeds.where(_is_long_seed()),
        {"seed": seeds},
        spread_by="doc_id",
        how="inner",
    )
    doc_seeds = materialize(
        occurrences.groupBy("doc_id").agg(F.collect_set("seed").alias("wanted"))
    )
    return_type = "array<struct<seed: bigint, start: bigint>>"
    runs = map_texts(
        lambda *chunk: list(map(find_runs, *chunk)),
        return_type,
        "text",
        F.col("wanted"),
    )
    return (
        prefilter_by_keys(texts, doc_seeds.select("doc_id"))
        .join(doc_seeds, "doc_id")
        .select("doc_id", F.inline(runs))
    )


def _chain_and_align(
    anchors: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    sort_cols = "doc_id", "source_doc_id", "shift", "start"
    sorted_anchors = (
        anchors.select(*sort_cols, "words")
        .repartition("doc_id")
        .sortWithinPartitions(*sort_cols)
    )
    chains = _map_rows(
        sorted_anchors, lambda batches: _chain_anchors(batches, rules), _CHAIN_SCHEMA
    )
    chains = materialize(chains.withColumn("chain", F.monotonically_increasing_id()))
    chains_with_excerpts = chains.join(
        _with_excerpts(chains, texts, rules.min_words), "chain"
    )
    return _map_rows(
        chains_with_excerpts,
        lambda batches: _align_batches(batches, rules),
        _PASSAGE_SCHEMA,
    )


def _chain_anchors(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[list[tuple]]:
    """Merge overlapping or adjacent anchors on each diagonal into matches, then yield chains long enough to align."""
    min_chain_words = 2 * rules.seed_words
    for anchors in rebatch_by_key(batches, "doc_id"):
        doc_ids, source_ids, shifts, starts, anchor_words = anchors.values()
        diagonal_ids = np.cumsum(change_mask(doc_ids, source_ids, shifts))
        ends = (
            pd.Series(starts + anchor_words).groupby(diagonal_ids).cummax().to_numpy()
        )
        first_idx = np.flatnonzero(
            change_mask(diagonal_ids) | (starts > np.roll(ends, 1))
        )
        lengths = np.maximum.reduceat(ends, first_idx) - starts[first_idx]
        matches = np.stack(
            [starts[first_idx], starts[first_idx] + shifts[first_idx], lengths], axis=1
        )
        doc_ids, source_ids = doc_ids[first_idx], source_ids[first_idx]
        yield [
            (doc_ids[low], source_ids[low], chain)
            for low, high in pairwise(
                [*np.flatnonzero(change_mask(doc_ids, source_ids)), len(doc_ids)]
            )
            for chain in build_chains(
                [Match(*match) for match in matches[low:high].tolist()]
            )
            if sum(match.words for match in chain) >= min_chain_words
        ]


def _with_excerpts(chains: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Fetch the document and source `excerpts` for each chain, with `margin` words of context on both sides."""

    def paginate(chunk: list[bytes]) -> list[list[bytes]]:
        words, bounds = WHITESPACE_TOKENIZER.encode(chunk)
        encoded_docs = np.split(words.astype(np.uint32), bounds[1:-1])
        return [
            [doc[i : i + PAGE_WORDS].tobytes() for i in range(0, len(doc), PAGE_WORDS)]
            for doc in encoded_docs
        ]

    def build_request(side: int, id_col: str, start_field: str) -> Column:
        first = F.col("matches")[0]
        last = F.element_at("matches", -1)
        word_range = (
            F.greatest(first[start_field] - margin, F.lit(0)),
            last[start_field] + last["words"] + margin,
        )
        page_numbers = F.sequence(
            *((position / PAGE_WORDS).cast("int") for position in word_range)
        )
        return F.struct(
            F.lit(side).alias("side"),
            F.col(id_col).alias("doc_id"),
            page_numbers.alias("numbers"),
        )

    chain_texts = prefilter_by_keys(
        texts,
        chains.select(F.explode(F.array("doc_id", "source_doc_id")).alias("doc_id")),
    )
    pages = chain_texts.select(
        "doc_id",
        F.posexplode(map_texts(paginate, "array<binary>")).alias("number", "words"),
    )
    sides = F.array(
        build_request(0, "doc_id", "start"),
        build_request(1, "source_doc_id", "source_start"),
    )
    requests = chains.select("chain", F.inline(sides)).withColumn(
        "number", F.explode("numbers")
    )
    page_key = F.struct("doc_id", "number").alias("page")
    joined = lookup_join(
        requests.select("chain", "side", page_key),
        {"page": pages.select(page_key, "words")},
        "chain",
        "inner",
    )
    excerpts = F.sort_array(F.collect_list(F.struct("side", "page.number", "words")))
    return joined.groupBy("chain").agg(excerpts.alias("excerpts"))


def _align_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[list[tuple]]:
    for batch in batches:
        yield [
            passage
            for chain in batch.to_struct_array()
            for passage in _align_chain(chain.as_py(), rules)
        ]


def _align_chain(chain: dict, rules: PassageRules) -> Iterator[tuple]:
    pages_by_side = [
        [page for page in chain["excerpts"] if page["side"] == side] for side in (0, 1)
    ]
    text, source = (
        memoryview(b"".join(page["words"] for page in pages)).cast("I")
        for pages in pages_by_side
    )
    offset, source_offset = (pages[0]["number"] * PAGE_WORDS for pages in pages_by_side)
    raw_matches = (match.values() for match in chain["matches"])
    matches = [
        Match(start - offset, source_start - source_offset, words)
        for start, source_start, words in raw_matches
    ]
    for alignment in align(matches, text, source, rules.min_identity):
        if alignment.end - alignment.start >= rules.min_words:
            doc_span = chain["doc_id"], offset + alignment.start, offset + alignment.end
            source_span = (
                chain["source_doc_id"],
                source_offset + alignment.source_start,
                source_offset + alignment.source_end,
            )
            yield *doc_span, *source_span, alignment.edits, alignment.identity
