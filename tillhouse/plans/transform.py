"""Transform job that loads the raw layer into the staging and quarantine tables.

Staging always matches the result of a full refresh. After the first run, processing is incremental: only files with new
records are cleansed, along with records recovered from quarantine and the few staged rows whose canonical name changed.
No other row is rewritten or assigned a new batch id. A change in settings triggers a full refresh.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.cleansing import aliases, quarantine
from tillhouse.cleansing.aliases import VOTE_TABLES, ATTRIBUTES_BY_ENTITY
from tillhouse.cleansing.fields import typed
from tillhouse.cleansing.staging import (
    cleanse,
    find_duplicate_ids,
    select_current_versions,
    filter_loadable,
    with_duplicate_flag,
)
from tillhouse.operators.keys import (
    filter_new_rows,
    generate_surrogate_key,
    max_key,
    prefilter_by_keys,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.reshape import union_by_name
from tillhouse.operators.sizing import cluster_for_write, fits_broadcast
from tillhouse.plans.ledger import open_batch
from tillhouse.plans.stored_settings import resolve_settings
from tillhouse.schema import RAW_RECOVERED, RAW_REJECTS, SALES_CLEAN, SALES_RAW
from tillhouse.session import run_concurrently
from tillhouse.settings import Settings
from tillhouse.sources.raw import key_by_content
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Warehouse, WriteResult


@dataclass(frozen=True)
class TransformReport:
    """Counts of staged rows, flagged rows among them, and newly quarantined records."""

    staged: int = 0
    flagged: int = 0
    quarantined: int = 0
    staged_paths: Sequence[str] = ()

    def __str__(self) -> str:
        return f"{self.staged:,} rows staged, {self.flagged:,} of them flagged; {self.quarantined:,} quarantined"


def run_transform(
    warehouse: Warehouse,
    settings: Settings | None = None,
    *,
    rebuild: bool = False,
    batch_id: int | None = None,
) -> TransformReport:
    """Run the transform in its own ledger batch. Fails if the raw layer is empty.

    Rows are tagged with `batch_id` if given (e.g. the id of the extract that ingested them), or else the new batch's id.
    """
    warehouse.require_rows(SALES_RAW)
    settings = resolve_settings(warehouse, settings)
    with open_batch(warehouse, SALES_RAW.name) as batch:
        key_by_content(warehouse)
        report = transform(
            warehouse,
            batch.batch_id if batch_id is None else batch_id,
            settings,
            rebuild=rebuild,
        )
        batch.rows_staged, batch.rows_rejected = report.staged, report.quarantined
    return report


@scratch_scope()
def transform(
    warehouse: Warehouse, batch_id: int, settings: Settings, *, rebuild: bool = False
) -> TransformReport:
    """Update the staging, quarantine and vote tables in one transaction. The raw layer must already be keyed."""
    settings.require_salt()
    new_paths = (
        None if rebuild else warehouse.written_since(SALES_RAW, settings.fingerprint)
    )
    has_recovered = RAW_RECOVERED in warehouse and bool(warehouse.paths(RAW_RECOVERED))
    if new_paths == () and not has_recovered:
        return TransformReport()
    records = raw = warehouse.read(SALES_RAW)
    new = None if new_paths is None else warehouse.read(SALES_RAW, new_paths)
    if new is not None:
        records = expand_to_full_files(raw, new)
        if has_recovered:
            recovered = _select_with_duplicate_ids(raw, warehouse.read(RAW_RECOVERED))
            records = records.unionByName(
                filter_new_rows(recovered, new, ["source_file"])
            )
    with warehouse.transaction() as txn:
        txn.create(SALES_CLEAN, RAW_REJECTS, *VOTE_TABLES.values())
        (staged, flagged), rejected = run_concurrently(
            warehouse.spark,
            partial(_stage_records, txn, records, new, batch_id, settings),
            partial(store_rejects, txn, records, batch_id),
        )
        if has_recovered:
            txn.replace(RAW_RECOVERED, txn.read(RAW_RECOVERED, paths=[]))
        txn.set_bookmark(SALES_RAW, settings.fingerprint)
    return TransformReport(staged.rows, flagged, rejected.rows, staged.paths)


def expand_to_full_files(raw: DataFrame, new: DataFrame) -> DataFrame:
    """Return all raw records from the source files in `new`, since id uniqueness is checked across the whole file.

    The range filter on file names enables data skipping via Parquet statistics; the join then selects the exact files.
    """
    source_file = F.col("source_file")
    file_names = materialize(new.select(source_file).distinct())
    in_range = raw.filter(
        source_file.between(
            *file_names.agg(F.min(source_file), F.max(source_file)).first()
        )
    )
    return lookup_join(
        in_range, {"source_file": file_names}, spread_by="source_line_no", how="inner"
    ).select(*raw.columns)


def _select_with_duplicate_ids(raw: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return the records matching `hashes`, plus any that share their source file and transaction id."""
    sale_key = F.struct("source_file", typed("transaction_id").alias("id")).alias(
        "sale"
    )
    matched_keys = materialize(
        prefilter_by_keys(raw, hashes)
        .join(hashes, "row_hash", "left_semi")
        .select("source_file", sale_key)
    )
    return materialize(
        expand_to_full_files(raw, matched_keys)
        .select("*", sale_key)
        .join(matched_keys, "sale", "left_semi")
        .drop("sale")
    )


def find_later_versions(staging: DataFrame, records: DataFrame) -> DataFrame:
    """Return staged rows that may supersede the given records. The result is empty if files arrive in order."""
    first_file = records.agg(F.min("source_file")).scalar()
    ids = (
        records.select(typed("transaction_id").alias("transaction_id"))
        .distinct()
        .hint("merge")
    )
    return (
        staging.filter(F.col("source_file") > first_file)
        .join(ids, "transaction_id", "left_semi")
        .drop("batch_id")
    )


def store_rejects(
    warehouse: Warehouse, records: DataFrame, batch_id: int | None
) -> WriteResult:
    """Quarantine distinct records that cannot be staged, skipping those already quarantined for the same reason."""
    existing_rejects = warehouse.read(RAW_REJECTS)
    new_rejects = filter_new_rows(
        materialize(quarantine.rejects(records)),
        existing_rejects,
        ["row_hash", "reason_code"],
    ).withColumns(
        {
            "reject_id": generate_surrogate_key(max_key(existing_rejects, "reject_id")),
            "batch_id": F.lit(batch_id),
            "rejected_at": F.current_timestamp(),
        }
    )
    return warehouse.append(RAW_REJECTS, new_rejects)


def store_sales(
    warehouse: Warehouse, sales: DataFrame, batch_id: int | None
) -> tuple[WriteResult, int]:
    """Upsert sales into staging and count the flagged rows. Transaction ids must be unique."""
    observation = Observation()
    rows = sales.withColumn("batch_id", F.lit(batch_id))
    rows = rows.observe(
        observation, F.count(F.nullif("dq_flags", F.lit(0))).alias("flagged")
    )
    return (
        warehouse.upsert(SALES_CLEAN, rows, ["transaction_id"]),
        observation.get["flagged"],
    )


def _stage_records(
    warehouse: Warehouse,
    records: DataFrame,
    new: DataFrame | None,
    batch_id: int,
    settings: Settings,
) -> tuple[WriteResult, int]:
    existing_rows = None
    if new is None:
        _store_vote_counts(warehouse, aliases.count_votes(records))
    else:
        previous_names = _get_canonical_names(warehouse)
        vote_counts = [
            aliases.count_votes(new),
            *map(warehouse.read, VOTE_TABLES.values()),
        ]
        _store_vote_counts(
            warehouse, aliases.merge_vote_counts(union_by_name(vote_counts))
        )
        staging = warehouse.read(SALES_CLEAN)
        stale_rows = _find_stale_name_rows(
            staging, previous_names, _get_canonical_names(warehouse)
        )
        existing_rows = materialize(
            union_by_name([find_later_versions(staging, records), stale_rows])
        )
    changed_sales = _build_changed_sales(
        records, existing_rows, _get_canonical_names(warehouse), settings
    )
    clustered = cluster_for_write(
        changed_sales, "transaction_date", source=records if new is None else new
    )
    return store_sales(warehouse, clustered, batch_id)


def _build_changed_sales(
    records: DataFrame,
    existing_rows: DataFrame | None,
    canonical_names: Mapping[str, DataFrame],
    settings: Settings,
) -> DataFrame:
    """Return current sale versions, with canonical names, that come from `records` or are renamed `existing_rows`.

    For large inputs, a record is shuffled only if its sale has multiple versions or its name requires a lookup.
    """

    def cleanse_and_deduplicate(
        df: DataFrame, duplicate_ids: DataFrame | None = None
    ) -> DataFrame:
        sales = cleanse(df, settings).withColumn("is_fresh", F.lit(True))
        sales = (
            sales if existing_rows is None else union_by_name([sales, existing_rows])
        )
        return select_current_versions(
            aliases.with_canonical_names(sales, canonical_names), duplicate_ids
        ).filter("is_fresh OR renamed")

    if fits_broadcast(records):
        return cleanse_and_deduplicate(records)
    broadcastable = {
        entity: table
        for entity, table in canonical_names.items()
        if fits_broadcast(table)
    }
    duplicate_ids = find_duplicate_ids(records, existing_rows)
    flagged = with_duplicate_flag(records, duplicate_ids)
    needs_shuffle = F.col("contested")
    for entity, table in canonical_names.items():
        if entity not in broadcastable:
            flagged = aliases.with_alias_mismatch_flag(
                flagged, f"dissents_on_{entity}", entity, table
            )
            needs_shuffle |= F.col(f"dissents_on_{entity}")
    fast_path_sales = aliases.with_canonical_names(
        filter_loadable(cleanse(flagged.filter(~needs_shuffle), settings)),
        broadcastable,
    )
    # Records that only need a name lookup skip deduplication.
    return union_by_name(
        [
            fast_path_sales,
            cleanse_and_deduplicate(
                flagged.filter(needs_shuffle),
                duplicate_ids if len(broadcastable) < len(canonical_names) else None,
            ),
        ]
    )


def _store_vote_counts(warehouse: Warehouse, vote_counts: DataFrame) -> None:
    """Materialize the vote counts in one scan and overwrite each entity's vote table."""
    materialized = materialize(vote_counts)
    counts_by_table = {
        table: materialized.filter(
            F.col("attribute").isin(*ATTRIBUTES_BY_ENTITY[entity])
        )
        for entity, table in VOTE_TABLES.items()
    }
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.replace, *item) for item in counts_by_table.items()),
    )


def _get_canonical_names(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        entity: aliases.get_canonical_values(warehouse.read(table), entity)
        for entity, table in VOTE_TABLES.items()
    }


def _find_stale_name_rows(
    staging: DataFrame,
    previous: Mapping[str, DataFrame],
    current: Mapping[str, DataFrame],
) -> DataFrame:
    """Return staged rows sourced from the raw layer that hold a name which is no longer canonical."""
    changed_names = {
        entity: materialize(current[entity].subtract(previous[entity]))
        for entity in current
    }
    from_raw = staging.dropna(subset="source_file").drop("batch_id")
    ids = materialize(
        aliases.with_canonical_names(from_raw, changed_names)
        .filter("renamed")
        .select("transaction_id")
    )
    return prefilter_by_keys(from_raw, ids).join(ids, "transaction_id", "left_semi")
