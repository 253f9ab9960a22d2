"""Jobs over the landed data: raw sale events, landed files and the upload log.

Each job takes a SparkSession and the folder holding the named Parquet tables
and returns a lazy DataFrame (a few also write, noted in their docstrings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velora.functions.rules import EVENT_FIELDS, sale_date, sale_time
from velora.operators import aggregates, bursts, cleaning, dependencies, files, graph, history, profiling, reports, vehicles
from velora.sources import bronze
from velora.sources.layers import write_layer
from velora.sources.tables import landed_files, read_table
from velora.sources.workspace import new_run_dir


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_events")


def positive_price_filter(spark: SparkSession, root: str) -> DataFrame:
    """Landed events with a valid positive price, price as a double."""
    return cleaning.positive_price_filter(events(spark, root))


def required_fields_filter(spark: SparkSession, root: str) -> DataFrame:
    """Landed events whose vehicle id, sale id and model name are present."""
    return cleaning.required_fields_filter(events(spark, root))


def deduplicate_by_vin(spark: SparkSession, root: str) -> DataFrame:
    """One unvalidated landed event per vehicle id, chosen deterministically."""
    return cleaning.deduplicate_raw_by_vin(events(spark, root))


def price_conform(spark: SparkSession, root: str) -> DataFrame:
    """Raw price text and the number it reads as."""
    return cleaning.price_conform(events(spark, root))


def sale_timestamp_parse(spark: SparkSession, root: str) -> DataFrame:
    """Raw sale time text with its parsed zone-less time and calendar date."""
    return events(spark, root).select(
        "source_file",
        "ingest_time",
        "sale_timestamp",
        sale_time("sale_timestamp").alias("sale_time"),
        sale_date("sale_timestamp").alias("sale_date"),
    )


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed by each cleaning rule and rows surviving."""
    return cleaning.cleaning_funnel(events(spark, root))


def funnel_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning funnel per landing batch."""
    return cleaning.funnel_by_batch(events(spark, root))


def rejected_rows_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write every rejected landed row, tagged with its first failed rule, to a
    quarantine table (replaced all-or-nothing) and return the written rows."""
    _, rejected = cleaning.tag_rejections(events(spark, root))
    target = out_root or f"{new_run_dir(spark, 'quarantine')}/quarantine"
    commit = write_layer(rejected, target)
    return spark.read.parquet(f"{target}/{commit['version']}")


def duplicate_vin_report(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles with more than one valid landed event."""
    return cleaning.duplicate_vin_report(events(spark, root))


def sale_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sale ids shared by two or more vehicles."""
    return profiling.sale_id_conflicts(events(spark, root))


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, blanks and distinct values of every landed column."""
    return profiling.column_null_profile(events(spark, root))


def electric_flag_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Electric flag settings per model name."""
    return aggregates.electric_flag_consistency(events(spark, root))


def model_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants of model names under a canonical name."""
    return profiling.model_name_variants(events(spark, root))


def heavy_hitter_vins(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle ids holding at least 1% of the valid landed events."""
    return profiling.heavy_hitter_vins(cleaning.passing_rows(events(spark, root)))


def approx_distinct_vins_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct vehicles per model among valid landed events."""
    return profiling.approx_distinct_vins_by_model(cleaning.passing_rows(events(spark, root)))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sale day, valid events that landed after the day closed."""
    return reports.late_arrival_report(cleaning.passing_rows(events(spark, root)))


def vehicle_sale_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write every state of each vehicle's sale record with its period of
    validity to a history table (replaced all-or-nothing) and return its rows."""
    target = out_root or f"{new_run_dir(spark, 'history')}/history"
    commit = write_layer(history.version_history(cleaning.passing_rows(events(spark, root))), target)
    return spark.read.parquet(f"{target}/{commit['version']}")


def closed_month_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and cars sold per sale month and model, at the month's close and now."""
    return history.month_restatement(cleaning.passing_rows(events(spark, root)))


def vin_typo_groups(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of vehicle ids that differ by a single character."""
    return vehicles.similar_ids(events(spark, root))


def resend_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Bursts in which the same vehicle landed again and again."""
    return bursts.resend_bursts(events(spark, root))


def vehicle_set_sketches(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store one summary of the landed vehicles per model and month, and estimate
    from these how many vehicles each model's months share."""
    target = out_root or f"{new_run_dir(spark, 'sketches')}/vehicles"
    commit = write_layer(vehicles.monthly_vehicle_sketches(cleaning.passing_rows(events(spark, root))), target)
    return vehicles.shared_vehicles(spark.read.parquet(f"{target}/{commit['version']}"))


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Event fields that determine others, apart from one percent of the rows."""
    return dependencies.column_dependencies(events(spark, root), EVENT_FIELDS)


def linked_record_groups(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles linked through shared vehicle or sale ids, with their group."""
    return graph.linked_record_groups(events(spark, root))


def duplicate_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files repeating another file's bytes."""
    return files.duplicate_landed_files(landed_files(spark, root))


def landing_batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Upload log against landed rows and files, per batch."""
    return files.landing_batch_audit(
        read_table(spark, root, "landing_batches"),
        events(spark, root).select("batch_id"),
        landed_files(spark, root).select("batch_id"),
    )


def bronze_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Landed files a run reads (path, length)."""
    return bronze.file_inventory(landed_files(spark, root).select("path", "length"))


def bronze_json_read(spark: SparkSession, root: str) -> DataFrame:
    """Matched landed files parsed into raw text rows, corrupt ones kept."""
    return bronze.parse_documents(landed_files(spark, root))


def bronze_corrupt_records(spark: SparkSession, root: str) -> DataFrame:
    """Matched landed files that cannot be parsed (path, length)."""
    return bronze.corrupt_files(landed_files(spark, root))


def bronze_compaction(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rewrite the landed files as a compact table and report each batch's contents."""
    found = landed_files(spark, root)
    compact = bronze.compact_documents(found, out_root or f"{new_run_dir(spark, 'compact')}/bronze")
    return bronze.batch_contents(found, compact)


def bronze_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether parsed raw rows carry the event contract."""
    parsed = bronze.drop_corrupt(bronze.parse_documents(landed_files(spark, root)))
    return bronze.contract_check(parsed)


def bronze_landing(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Land every batch of sale events as JSON Lines (one folder per batch) and
    read the landed files back line by line."""
    target = landing_root or f"{new_run_dir(spark, 'landing')}/landing"
    bronze.land_events(events(spark, root), target)
    return bronze.read_landed_events(spark, target)
