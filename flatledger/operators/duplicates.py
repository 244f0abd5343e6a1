"""Detect concurrent offers that advertise the same flat.

Two offers are duplicates if they have the same type, location and room count, their areas differ
by at most a square metre, the higher price is at most 10% above the lower, and their active date
ranges overlap.

Offers are joined on a grid of area, price and time, so only nearby candidates are compared. Two
date ranges overlap if and only if the later one starts within the earlier. Each offer is therefore
a *probe* in the period in which it starts, and a *target* in every period in which it is active.
"""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least, lit

from flatledger.functions.offers import (
    area_hundredths,
    has_price_and_area,
    all_not_null,
)
from flatledger.operators.graphs import connected_components
from flatledger.operators.skew import (
    HOT_GROUP_ROWS,
    find_hot_groups,
    join_salted,
    get_setting,
)
from flatledger.operators.versions import latest_versions
from flatledger.schemas import OFFER_ID
from flatledger.sources.scratch import materialize

# In hundredths of a square metre.
MAX_AREA_GAP = 100
MAX_PRICE_RATIO = Decimal("1.1")

_BLOCKING_KEYS = ["offer_type", "city", "district", "neighbourhood", "no_rooms"]
_PERIOD_DAYS = 32
# Cells are slightly narrower than the price tolerance and the search radius slightly wider. Despite
# floating-point error, prices in one cell then always match and all matches are within the radius.
_PRICE_CELL_WIDTH = math.log(MAX_PRICE_RATIO) * 0.999
_PRICE_SEARCH_RADIUS = math.log(MAX_PRICE_RATIO) * 1.001
# Each probe in a dense cell joins many targets, so cells are salted more than other hot groups.
_WORK_PER_PROBE = 50


def duplicate_offers(history: DataFrame) -> DataFrame:
    """Return each pair of duplicate offers once, with the smaller id first."""
    flats = _prepare_flats(history).withColumn("period_days", lit(_PERIOD_DAYS))
    return (
        _match_duplicates(flats, _explode_periods(flats))
        .filter("struct(target.begins, target.id) < struct(begins, id)")
        .selectExpr(
            "least(id, target.id) AS id_a",
            "greatest(id, target.id) AS id_b",
            "IF(id < target.id, price, target.price) AS price_a",
            "IF(id < target.id, target.price, price) AS price_b",
            "(offer_source = target.offer_source) IS TRUE AS same_advertiser",
        )
    )


def cluster_duplicate_offers(history: DataFrame) -> DataFrame:
    """Assign each offer a ``flat_id``, the smallest id in its connected component of duplicates.

    Pairs are not enumerated, since a flat with n adverts has O(n^2) of them. Offers in one grid
    cell that are active on the same day are all mutual duplicates, so a probe needs only one edge
    per cell. Choosing the match with the earliest start keeps each cell connected.
    """
    flats = _prepare_flats(history)
    hot_groups = find_hot_groups(flats, _BLOCKING_KEYS, _probes_per_task(flats))
    flats = hot_groups.mark(flats, _BLOCKING_KEYS).selectExpr(
        *flats.columns, f"IF(_group_rows IS NULL, {_PERIOD_DAYS}, 1) AS period_days"
    )
    edges = (
        _match_duplicates(flats, _select_representatives(flats))
        .groupBy("id", "target.size_cell", "target.price_cell")
        .agg(expr("min(struct(target.begins, target.id)).id AS b"))
        .selectExpr("id AS a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", OFFER_ID)
    offers = history.select(OFFER_ID).dropna().distinct()
    return offers.join(components, OFFER_ID, "left").selectExpr(
        OFFER_ID,
        f"coalesce(smallest, {OFFER_ID}) AS flat_id",
        "coalesce(size, 1) AS n_offers",
    )


def _prepare_flats(history: DataFrame) -> DataFrame:
    """Materialize offers with all fields needed for matching, adding grid cells and epoch days."""
    return materialize(
        latest_versions(history)
        .filter(all_not_null(*_BLOCKING_KEYS) & has_price_and_area())
        .withColumn("size", area_hundredths())
        .selectExpr(
            f"{OFFER_ID} AS id",
            *_BLOCKING_KEYS,
            "offer_source",
            "size",
            "price",
            f"size - size % {MAX_AREA_GAP} AS size_cell",
            f"{_price_cell()} AS price_cell",
            "unix_date(offer_first_seen) AS begins",
            "unix_date(offer_last_seen) AS ends",
        )
    )


def _price_cell(log_offset: float = 0.0) -> str:
    return f"floor((ln(price) + {log_offset}D) / {_PRICE_CELL_WIDTH}D)"


def _probes_per_task(flats: DataFrame) -> int:
    return max(1, get_setting(flats, HOT_GROUP_ROWS) // _WORK_PER_PROBE)


def _explode_periods(flats: DataFrame) -> DataFrame:
    periods = "sequence(floor(begins / period_days), floor(ends / period_days))"
    return flats.filter("begins <= ends").withColumn(
        "period", expr(f"explode({periods})")
    )


def _select_representatives(flats: DataFrame) -> DataFrame:
    """Select a bounded set of targets per cell and period that still matches the same probes.

    Among targets with the same size and date range within the period, a probe that matches any of
    them also matches the lowest- or highest-priced one.
    """
    # A corrupt offer that ends before it starts needs to look this many days further back.
    lookback = flats.selectExpr("greatest(max(begins - ends), 1)").scalar()
    period_start = expr("period * period_days")
    return (
        _explode_periods(flats)
        .withColumns(
            {
                "begins": greatest("begins", period_start - lookback),
                "ends": least("ends", period_start + expr("period_days - 1")),
            }
        )
        .groupBy(
            *_BLOCKING_KEYS,
            "size_cell",
            "price_cell",
            "period",
            "size",
            "begins",
            "ends",
        )
        .agg(expr("array(min(struct(price, id)), max(struct(price, id))) AS extremes"))
        .selectExpr("* EXCEPT (extremes)", "inline(array_distinct(extremes))")
    )


def _match_duplicates(flats: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each flat to every duplicate ``target`` active on its start date, including itself."""
    size_cells = (
        f"array(size_cell - {MAX_AREA_GAP}, size_cell, size_cell + {MAX_AREA_GAP})"
    )
    price_cells = f"sequence({_price_cell(-_PRICE_SEARCH_RADIUS)}, {_price_cell(_PRICE_SEARCH_RADIUS)})"
    probes = flats.withColumn("period", expr("floor(begins / period_days)")).withColumn(
        "size_cell", expr(f"explode(array_distinct({size_cells}))")
    )
    target_columns = [
        name
        for name in targets.columns
        if name not in (*_BLOCKING_KEYS, "period", "period_days")
    ]
    targets = targets.selectExpr(
        *_BLOCKING_KEYS,
        "size_cell",
        f"explode({price_cells}) AS price_cell",
        "period",
        f"struct({', '.join(target_columns)}) AS target",
    )
    join_keys = [*_BLOCKING_KEYS, "size_cell", "price_cell", "period"]
    return join_salted(
        probes, targets, join_keys, "id", slice_rows=_probes_per_task(flats)
    ).filter(
        f"""abs(size - target.size) <= {MAX_AREA_GAP}
            AND target.begins <= least(begins, ends) AND begins <= target.ends
            AND greatest(price, target.price) <= {MAX_PRICE_RATIO} * least(price, target.price)"""
    )
