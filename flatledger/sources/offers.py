"""Offer sources. Each source supplies records; validation, storage and merging are shared."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flatledger.operators import extraction, listings
from flatledger.operators.records import check_batches, parse_payloads
from flatledger.schemas import STAGING, conform_to_schema
from flatledger.sites import POLISH_FLATS, Site
from flatledger.sources.days import SourceDay, collect_days, source_day_filter
from flatledger.sources.producers import Producer, produce_records
from flatledger.sources.scratch import materialize
from flatledger.sources.store import Table
from flatledger.sources.warehouse import REJECTED_BATCHES, REJECTED_CARDS


@dataclass(frozen=True)
class SourceOutput:
    """The offers and rejected records that a source produced for a set of days."""

    # Contains ``ds``, ``source`` and any subset of the offer fields.
    offers: DataFrame
    # Pairs of quarantine table and rejected rows. Each row includes ``source`` and ``ds``.
    rejects: Sequence[tuple[Table, DataFrame]] = ()


class OfferSource(ABC):
    """Base class for sources that produce offer records by business day."""

    @property
    def is_trial(self) -> bool:
        """Whether the output is intentionally incomplete and so must never be loaded."""
        return False

    @abstractmethod
    def days(self) -> DataFrame:
        """Return the ``source`` and ``ds`` pairs that have input. Duplicates are allowed."""

    @abstractmethod
    def deliver(self, days: Sequence[SourceDay]) -> SourceOutput:
        """Return the records for the given days."""


@dataclass(frozen=True)
class StoredPages(OfferSource):
    """Offers extracted from the stored result pages of a crawl.

    Setting ``page_limit`` makes this a trial run limited to that many pages per source and day.
    If ``filter_cities`` is false, all listings of flats are read regardless of location.
    """

    start_lines: DataFrame
    places: DataFrame
    pages: DataFrame
    page_limit: int | None = None
    filter_cities: bool = True
    site: Site = POLISH_FLATS

    @property
    def is_trial(self) -> bool:
        return self.page_limit is not None

    def days(self) -> DataFrame:
        return self.pages.select("source", "ds")

    def deliver(self, days: Sequence[SourceDay]) -> SourceOutput:
        # Discover across all sources: a listing may be linked only from another source's page.
        discovery_pages = self.pages.filter(col("ds").isin({day.ds for day in days}))
        listings_df = listings.discover_listings(
            self.start_lines,
            self.places,
            discovery_pages,
            self.site,
            self.filter_cities,
        )
        pages = self.pages.filter(source_day_filter(days))
        counts = listings.get_selected_page_counts(listings_df, pages, self.site)
        cards = materialize(
            listings.parse_selected_cards(pages, counts, self.page_limit, self.site)
        )
        return SourceOutput(
            extraction.accepted_offers(cards).drop(*extraction.CARD_KEY),
            [(REJECTED_CARDS, extraction.rejected_cards(cards))],
        )


@dataclass(frozen=True)
class JsonFeed(OfferSource):
    """Offers that arrive as JSON objects. Any invalid record rejects the entire batch."""

    records: DataFrame

    def days(self) -> DataFrame:
        return self.records.select("source", "ds")

    def deliver(self, days: Sequence[SourceDay]) -> SourceOutput:
        return _validate_batches(self.records.filter(source_day_filter(days)))


@dataclass(frozen=True)
class ProducedOffers(OfferSource):
    """Offers parsed by a Python function from raw input, such as another site's pages or exports.

    ``inputs`` contains ``source``, ``ds`` and any columns that ``producer`` reads. The producer runs
    on the executors, only for the requested days. Its records are validated like a JSON feed:
    unparseable input, inconsistent or unknown fields, or an invalid value rejects the entire day.
    """

    inputs: DataFrame
    producer: Producer

    def days(self) -> DataFrame:
        return self.inputs.select("source", "ds")

    def deliver(self, days: Sequence[SourceDay]) -> SourceOutput:
        return _validate_batches(
            produce_records(self.inputs.filter(source_day_filter(days)), self.producer)
        )


@dataclass(frozen=True)
class RecordTable(OfferSource):
    """Offers from any DataFrame that has ``ds`` and some or all of the offer fields."""

    source_id: str
    records: DataFrame

    def days(self) -> DataFrame:
        return self._stamped().select("source", "ds")

    def deliver(self, days: Sequence[SourceDay]) -> SourceOutput:
        return SourceOutput(self._stamped().filter(source_day_filter(days)))

    def _stamped(self) -> DataFrame:
        return self.records.withColumn("source", lit(self.source_id))


def read_all_offers(sources: Sequence[OfferSource]) -> DataFrame:
    """Union all available offers from the sources into one DataFrame with the staging schema."""
    outputs = (source.deliver(collect_days(source.days())) for source in sources)
    return reduce(
        DataFrame.unionByName,
        (conform_to_schema(output.offers, STAGING) for output in outputs),
    )


def _validate_batches(feed: DataFrame) -> SourceOutput:
    parsed_df = materialize(parse_payloads(feed))
    validation_df = check_batches(parsed_df).withColumnRenamed("refusal", "reason")
    rejected_df = materialize(validation_df.filter("reason IS NOT NULL"))
    valid_df = parsed_df.filter(~source_day_filter(collect_days(rejected_df)))
    return SourceOutput(
        valid_df.selectExpr(*STAGING.names), [(REJECTED_BATCHES, rejected_df)]
    )
