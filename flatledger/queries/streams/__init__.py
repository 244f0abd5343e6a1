"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.queries import inputs
from flatledger.sources.tables import stream_table
from flatledger.streaming import announcements, landing, market, offers, pages


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from the stream of staged days, skipping late-arriving days."""
    warehouse = inputs.create_scratch_warehouse(
        spark, data_dir, staging="staged_offers"
    )
    tracker_stream = stream_table(spark, data_dir, "etl_tracker")
    announcements.merge_announced_days(tracker_stream, warehouse).awaitTermination()
    return inputs.format_for_export(warehouse.history())


def stream_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that arrived late relative to their source's high-water mark."""
    warehouse = inputs.create_scratch_warehouse(
        spark, data_dir, staging="staged_offers"
    )
    tracker_stream = stream_table(spark, data_dir, "etl_tracker")
    announcements.record_late_days(tracker_stream, warehouse).awaitTermination()
    return warehouse.read(announcements.LATE_DAYS)


def stream_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot landing folder into staging and return each file's load status."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, tracker="etl_tracker")
    folder = inputs.restore_snapshot_folder(spark, data_dir)
    landing.stage_landing_files(folder, warehouse).awaitTermination()
    return landing.build_landing_report(warehouse)


def stream_extract_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract deduplicated offer records from the stream of stored pages."""
    store = inputs.create_scratch_warehouse(spark, data_dir)
    pages_stream = stream_table(spark, data_dir, "listing_pages")
    pages.start_offer_extraction(pages_stream, store).awaitTermination()
    return store.read(pages.EXTRACTED_OFFERS)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each price drop of five percent or more."""
    store = inputs.create_scratch_warehouse(spark, data_dir)
    offers.track_price_drops(
        _stream_sightings(spark, data_dir), store
    ).awaitTermination()
    return offers.read_findings(store, offers.PRICE_ALERTS)


def stream_offer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each offer's sightings into active periods, splitting on gaps of over a week."""
    store = inputs.create_scratch_warehouse(spark, data_dir)
    offers.track_spells(_stream_sightings(spark, data_dir), store).awaitTermination()
    return offers.read_findings(store, offers.SPELLS)


def stream_weekly_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly supply and price range by city and offer type."""
    store = inputs.create_scratch_warehouse(spark, data_dir)
    market.track_weekly_market(
        _stream_sightings(spark, data_dir), store
    ).awaitTermination()
    return store.read(market.WEEKLY_MARKET)


def stream_bargains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers priced far below their district's historical baseline."""
    store = inputs.create_scratch_warehouse(spark, data_dir)
    history_df = inputs.history(spark, data_dir)
    market.flag_bargains(
        _stream_sightings(spark, data_dir), history_df, store
    ).awaitTermination()
    return store.read(market.BARGAINS)


def _stream_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "staged_offers")
