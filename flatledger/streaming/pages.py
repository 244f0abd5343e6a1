"""Streaming extraction of offers from stored pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from flatledger.operators.extraction import accepted_offers, parse_cards, rejected_cards
from flatledger.operators.sightings import deduplicate_sightings
from flatledger.schemas import STAGING
from flatledger.sites import POLISH_FLATS, Site
from flatledger.sources.days import collect_days
from flatledger.sources.scratch import cached
from flatledger.sources.store import Store, Table
from flatledger.sources.tables import use_all_cores
from flatledger.sources.warehouse import REJECTED_CARDS
from flatledger.streaming.batches import start_stream

# Partitions are named "<ds>.<commit>", so a micro-batch reads only the dates it contains.
EXTRACTED_OFFERS = Table("extracted_offers", STAGING)


def start_offer_extraction(
    pages: DataFrame,
    store: Store,
    site: Site = POLISH_FLATS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each distinct record once to ``EXTRACTED_OFFERS``, and quarantine rejected cards.

    Records are deduplicated against the output table. There is no streaming state to expire,
    so pages may arrive arbitrarily late.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        with cached(parse_cards(use_all_cores(batch_df, "page_id"), site)) as cards:
            dates = tuple({day.ds.isoformat() for day in collect_days(cards)})
            affected_partitions = [
                name for name in store.parts(EXTRACTED_OFFERS) if name.startswith(dates)
            ]
            offers = deduplicate_sightings(accepted_offers(cards))
            new_offers = offers.subtract(
                store.read(EXTRACTED_OFFERS, affected_partitions)
            )
            store.replace_parts(
                EXTRACTED_OFFERS, new_offers, expr(f"ds || '.{store.commit_number}'")
            )
            store.append(REJECTED_CARDS, rejected_cards(cards))

    return start_stream("extraction", pages, store, process_batch, trigger_interval)
