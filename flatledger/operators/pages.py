"""Parse stored pages into rows of raw text using Arrow UDFs, without a shuffle."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, posexplode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

import flatledger.sites
from flatledger.operators import markup
from flatledger.schemas import BOOLEAN, STRING, STRING_ARRAY, build_schema
from flatledger.session import limit_arrow_batches
from flatledger.sites import POLISH_FLATS, Site

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(flatledger.sites)

CARD_SCHEMA = build_schema(
    offer_source_id=STRING,
    title=STRING,
    has_link=BOOLEAN,
    url=STRING,
    place_text=STRING,
    params=STRING_ARRAY,
    footer=STRING_ARRAY,
    repairs=STRING_ARRAY,
)
# Pages parsed per Arrow conversion. Results use several times more memory as Python objects.
PAGE_BATCH_SIZE = 64


def offer_cards(
    pages: DataFrame, site: Site = POLISH_FLATS, wary: bool = False
) -> DataFrame:
    """Return one row per card, replacing ``html`` with ``card_no`` and ``CARD_SCHEMA`` fields."""
    limit_arrow_batches(pages.sparkSession)
    cards = _extract_from_html(
        partial(markup.read_cards, site=site, wary=wary), CARD_SCHEMA
    )
    page_cols = [name for name in pages.columns if name != "html"]
    exploded = pages.select("*", posexplode(cards).alias("card_at", "card"))
    return exploded.selectExpr(*page_cols, "card_at + 1 AS card_no", "card.*")


def location_links(pages: DataFrame, site: Site = POLISH_FLATS) -> DataFrame:
    """Return one row per link to a nearby listing, replacing ``html`` with ``target``."""
    limit_arrow_batches(pages.sparkSession)
    targets = _extract_from_html(partial(markup.read_links, site=site), STRING)
    return (
        pages.withColumn("target", explode(targets)).where("target != '#'").drop("html")
    )


def _extract_from_html(parser: Callable[[str], list], item_type: DataType) -> Column:
    """Build an array column by applying ``parser`` to ``html``, tolerating invalid UTF-8."""
    arrow_type = to_arrow_type(ArrayType(item_type))

    def read_batch(pages: pa.Array) -> pa.Array:
        decoded_pages = (
            (page.as_py() or b"").decode(errors="replace") for page in pages
        )
        return pa.array(list(map(parser, decoded_pages)), arrow_type)

    def read_pages(pages: pa.Array) -> pa.Array:
        offsets = range(0, len(pages) or 1, PAGE_BATCH_SIZE)
        return pa.concat_arrays(
            [read_batch(pages.slice(i, PAGE_BATCH_SIZE)) for i in offsets]
        )

    return arrow_udf(read_pages, ArrayType(item_type))(col("html").cast("binary"))
