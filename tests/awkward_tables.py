"""Small synthetic input tables with far more data quality issues than real data.

Values are sampled from small pools, so ties, duplicates and boundary cases are common.
"""

import csv
import datetime as dt
import io
import json
import random
from decimal import Decimal

from flatledger.schemas import OFFER, OPEN_END_DATE, STAGING
from flatledger.sources.tables import INPUT_SCHEMAS
from tests.support import card_html, day, page, write_parquet

SOURCES = ["alpha", "beta_2", "_żółw+ 5%"]
IDS = (
    ["hot"] * 30
    + [f"id{n}" for n in range(60)]
    + ["ID1", "", " ", "ż", "😀", "ｚ", None]
)
TITLES = [
    "Loft",
    'Loft "Nova", centrum',
    " a\nb ",
    "a\r\nb\r\n",
    "c\\",
    "NULL",
    "",
    None,
]
PRICES = (
    "1000 1000 1000 950 950.01 1100 1100.01 1210 909.09 0 -5 0.01 99999999.99".split()
)
AREAS = "38 38.01 39 39.01 40 40 40.125 60 90 90.5 0 -0.0 -1 nan inf".split()
PLACES = ["krakow", "lodz", "sopot", "poznan"]


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)
    tables = {
        "staged_offers": [_random_sighting(rng) for _ in range(1500)],
        "offer_history": [
            _random_version(rng, key) for key in rng.sample(range(1, 10**6), 1500)
        ],
        "etl_tracker": _random_tracker_rows(rng),
        "snapshot_lines": _random_snapshot_lines(rng),
        "feed_records": _random_feed_records(rng),
        "listing_pages": [_random_page(rng, page_id) for page_id in range(150)],
        "start_urls": [
            {"listing_url": rng.choice(["", " ", "\t"]) + _random_url(rng)}
            for _ in range(14)
        ]
        + [{"listing_url": text} for text in ("", "\xa0\r", "x")],
        "crawl_places": [
            {
                "slug": slug,
                "is_selected": slug != "sopot",
                "is_expandable": slug != "poznan",
            }
            for slug in PLACES
        ],
    }
    tables["staged_offers"] += tables["staged_offers"][:100]
    for name, rows in tables.items():
        write_parquet(output_dir / f"{name}.parquet", rows, INPUT_SCHEMAS[name])


def _biased_choice(rng, common_value, *rare_values):
    return common_value if rng.random() < 0.8 else rng.choice([*rare_values, None])


def _random_offer(rng):
    return {
        "offer_source_id": rng.choice(IDS),
        "offer_type": _biased_choice(rng, "rent", "sell", "sell_new", "Rent"),
        "offer_title": _biased_choice(rng, *TITLES),
        "offer_url": _biased_choice(
            rng, "https://flats.example/1", "https://flats.example/2"
        ),
        "offer_location_raw": _biased_choice(rng, "Kraków, Podgórze", "Łódź"),
        "province": _biased_choice(rng, None, "łódzkie"),
        "county": None,
        "city": _biased_choice(rng, "kraków", "łódź", "lódź", ""),
        "district": _biased_choice(rng, "podgórze", "bałuty"),
        "neighbourhood": _biased_choice(rng, "płaszów", "rybitwy"),
        "no_rooms": _biased_choice(rng, 2, 1, 3, -1),
        "price": None if rng.random() < 0.1 else Decimal(rng.choice(PRICES)),
        "area": None if rng.random() < 0.05 else float(rng.choice(AREAS)),
        "offer_source": _biased_choice(
            rng, "Oferta prywatna", "Biuro A", "Biuro B", "biuro a"
        ),
    }


def _random_staging_date(rng):
    return day("09-26") + dt.timedelta(
        rng.choice([*range(12), 19, 27, 40, 41, 50, 96, 98, 99])
    )


def _random_sighting(rng):
    return {
        "ds": _random_staging_date(rng),
        "source": rng.choice(SOURCES),
    } | _random_offer(rng)


def _random_version(rng, surrogate_key):
    first_seen = day(rng.choice(["2019-03-01", "2019-10-20", "03-01", "08-25"]))
    first_seen += dt.timedelta(rng.randrange(35))
    price_start = first_seen + dt.timedelta(rng.choice([0, 0, 0, 3, 20, -2]))
    last_seen = min(
        price_start + dt.timedelta(rng.choice([0, 1, 2, 5, 9, 40, -3])), day("10-01")
    )
    offer = _random_offer(rng)
    if rng.random() < 0.7:
        offer["offer_source_id"] = f"old{rng.randrange(900)}"
    elif offer["offer_source_id"] in IDS[-15:-7]:
        offer["offer_source_id"] = None
    return offer | {
        "sk_offer": surrogate_key,
        "offer_first_seen": first_seen,
        "offer_last_seen": last_seen,
        "offer_days_total": (last_seen - first_seen).days + rng.choice([1, 1, 1, 0]),
        "row_actv_flg": rng.choice([True, False, False, None]),
        "price_start": price_start,
        "price_end": rng.choice([last_seen, OPEN_END_DATE]),
    }


def _random_tracker_rows(rng):
    rows = []
    for _ in range(110):
        ds = _random_staging_date(rng)
        source = rng.choice(SOURCES)
        load_ts = dt.datetime.combine(
            ds + dt.timedelta(rng.choice([0, 0, 0, 1, 30])), dt.time(12)
        )
        is_merged = ds <= day("09-29") + dt.timedelta(SOURCES.index(source))
        rows.append(
            {
                "table_name": _biased_choice(rng, f"stg_{source}", source)
                or "wrk_alpha",
                "ds": ds,
                "stg_loaded": _biased_choice(rng, True, False),
                "stg_load_ts": None if rng.random() < 0.05 else load_ts,
                "dwh_loaded": _biased_choice(rng, is_merged, False),
                "dwh_load_ts": _biased_choice(rng, load_ts),
            }
        )
    return rows


def _to_csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue()[:-2]


def _random_snapshot_lines(rng):
    corruptions = [
        lambda fields: _to_csv_line(fields[:-1]),
        lambda fields: _to_csv_line([*fields, ""]),
        lambda fields: _to_csv_line(STAGING.names),
        lambda fields: _to_csv_line(fields[:-1]) + ',"never closed',
        lambda fields: _to_csv_line(fields[:-1]) + ',in "the" middle',
        lambda fields: _to_csv_line([fields[0], fields[1].upper() + "x", *fields[2:]]),
        lambda fields: _to_csv_line([*fields[:12], "2.0", *fields[13:]]),
        lambda fields: _to_csv_line([*fields[:13], "99999999.995", *fields[14:]]),
        lambda fields: _to_csv_line([*fields[:14], "NaN", fields[15]]),
        lambda fields: "",
    ]
    lines = []
    for source in SOURCES:
        for ds in map(day, "09-30 10-02 10-03 10-09 10-10 10-11 10-12 11-02".split()):
            file_name = f"{source}_{ds:%Y_%m_%d}.csv"
            numeric_fields = {
                "area": rng.choice(["40", "4.5e1", ""]),
                "price": rng.choice(["1.005", "-.5"]),
            }
            records = [
                [str(ds), source, *(_random_offer(rng) | numeric_fields).values()]
                for _ in range(12)
            ]
            lines += [(file_name, _to_csv_line(fields)) for fields in records]
            if corruptions and rng.random() < 0.4:
                string_fields = [
                    str(field or "").replace("\r\n", " ") for field in records[0]
                ]
                lines.append((file_name, corruptions.pop()(string_fields)))
    invalid_file_names = [
        "alpha_2021_02_30.csv",
        "alpha_2020_10_09.csv.tmp",
        "kopia zapasowa.csv",
        ".hidden",
    ]
    lines += [(file_name, lines[0][1]) for file_name in invalid_file_names]
    return [
        {"line_id": line_id, "file_name": file_name, "csv_line": line}
        for line_id, (file_name, line) in enumerate(lines)
    ]


def _random_feed_records(rng):
    corruptions = [
        lambda offer: None,
        lambda offer: "[]",
        lambda offer: json.dumps(offer)[:-1],
        lambda offer: json.dumps(offer) + " and more",
        lambda offer: json.dumps(offer, sort_keys=True),
        lambda offer: json.dumps(offer | {"floor": 2, "Price": None}),
        lambda offer: json.dumps(offer | {"no_rooms": 2.5}),
        lambda offer: json.dumps(offer | {"area": "40 m²"}),
    ]
    rows = []
    for source in SOURCES:
        for offset in range(6):
            columns = OFFER.names[: rng.choice([12, 14, 14])]
            offers = [
                _random_offer(rng) | {"area": 40.5, "price": rng.choice(PRICES)}
                for _ in range(10)
            ]
            offers = [{name: offer[name] for name in columns} for offer in offers]
            payloads = [json.dumps(offer, ensure_ascii=offset % 2) for offer in offers]
            if corruptions and rng.random() < 0.45:
                payloads.append(corruptions.pop()(offers[0]))
            ds = day("11-25") + dt.timedelta(offset)
            rows += [
                {"source": source, "ds": ds, "payload": payload} for payload in payloads
            ]
    return [row | {"record_id": record_id} for record_id, row in enumerate(rows)]


def _random_url(rng):
    path = rng.choice(
        ["wynajem/mieszkanie"] * 4 + ["sprzedaz/nowe-mieszkanie", "sprzedaz/dom"]
    )
    suffix = rng.choice(["/"] * 5 + ["", "/?a=1"])
    return f"https://flats.example/{path}/{rng.choice(PLACES)}{suffix}"


def _random_card(rng):
    locations = [
        "Kraków, Podgórze, Płaszów",
        "Ząbki, wołomiński, mazowieckie",
        "Łódź",
        "Lublin,",
        "",
    ]
    params = [
        _biased_choice(rng, "2 pokoje", ">10 pokoi", "2 piętro"),
        _biased_choice(
            rng,
            f"{rng.choice([1, 2])} 500 zł",
            "Zapytaj o cenę",
            "900 €",
            "1.200,555 zł",
        ),
        _biased_choice(rng, "45,5 m²", "1 200 m²", "4,5,6 m²"),
    ]
    return card_html(
        rng.choice(IDS[25:40] + [""]),
        rng.choice(TITLES[:-1]),
        f"Mieszkanie na {_biased_choice(rng, 'wynajem', 'sprzedaż')}: {rng.choice(locations)}",
        [text for text in params if text],
        rng.choice(
            [["Oferta prywatna"], ["Biuro", " Biuro A\xa0", "Wyróżnione"], [""], []]
        ),
    )


def _random_page(rng, page_id):
    row = page(
        page_id,
        *(_random_card(rng) for _ in range(rng.randrange(6))),
        url=_random_url(rng),
        idx=rng.choice([1, 1, 1, 2, 3]),
        count=rng.choice([None, 0, 1, 2, 2, "003", 2**31]),
        links=[
            rng.choice([_random_url(rng), "#", "/relative/", ""])
            for _ in range(rng.randrange(3))
        ],
        ds=rng.choice(["10-02", "10-12", "11-03"]),
        source=rng.choice(SOURCES[:2]),
    )
    return row | {"html": None} if rng.random() < 0.05 else row
