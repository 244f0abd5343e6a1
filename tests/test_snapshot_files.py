import csv
import random
import re
from itertools import product
from pathlib import Path

import pytest

from flatledger.operators.records import parse_snapshot_lines
from flatledger.plans.snapshots import store_offers
from flatledger.plans.staging import stage_snapshots
from flatledger.schemas import SNAPSHOT_LINES, STAGING
from flatledger.sources import snapshots
from flatledger.sources.files import Folder
from flatledger.streaming import landing
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    sighting,
    task_figures,
    values,
)


def make_csv_edge_case_sightings(count):
    """Generate sightings whose titles are random combinations of CSV edge cases."""
    rng = random.Random(0)
    tokens = [
        '"',
        ",",
        "\r",
        "\n",
        "\r\n",
        "\\",
        " ",
        "\t",
        "NULL",
        "#",
        "\0",
        "\uffff",
        "ż",
        "😀",
    ]
    return [
        sighting(
            str(i),
            "11-02",
            i,
            offer_title="".join(rng.choices(tokens, k=rng.randrange(1, 7))),
        )
        for i in range(count)
    ]


def test_snapshot_file_has_expected_bytes(spark, tmp_path):
    offer = sighting(
        "A1", "11-02", 2500, offer_title='Loft "Nova",\ncentrum', county="", no_rooms=2
    )
    snapshots.write_snapshots(
        create_df(spark, [offer], STAGING), Folder(spark, tmp_path / "out")
    )
    (part_file,) = (tmp_path / "out" / "demo_2020_11_02.csv").glob("part-*")
    assert part_file.read_bytes() == (
        b'2020-11-02,demo,A1,rent,"Loft ""Nova"",\ncentrum",,,,,warszawa,,,2,2500.00,40.0,\r\n'
    )


def test_round_trip_preserves_all_values(spark, warehouse):
    offers = make_csv_edge_case_sightings(500) + [
        sighting("A", "11-03", None, "a/b: *[ż]", area=float("-inf"))
    ]
    store_offers(warehouse, create_df(spark, offers * 2, STAGING))
    assert_same_rows(warehouse.snapshot_rows().drop("file_name"), offers)
    assert values(
        warehouse.snapshot_rows().select("file_name").distinct(), "file_name"
    ) == [
        ("a/b: *[ż]_2020_11_03.csv",),
        ("demo_2020_11_02.csv",),
    ]


def test_large_file_from_another_writer_is_read_in_parallel(spark, tmp_path, settings):
    offers = make_csv_edge_case_sightings(500)
    path = tmp_path / "demo_2020_11_02.csv"
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.DictWriter(file, STAGING.names).writerows(offers)
    settings({"spark.sql.files.maxPartitionBytes": 500})

    assert snapshots.read_fragments(spark, [str(path)]).rdd.getNumPartitions() > 50
    assert_same_rows(
        snapshots.read_snapshots(spark, [str(path)]).drop("file_name"), offers
    )


def test_lines_between_stray_quotes_are_not_merged(spark, tmp_path):
    lines = ['a,"b', 'c,"d', 'e,"f', *["between"] * 3, 'g"g', '"h', "i"]
    (tmp_path / "x.csv").write_bytes("\r\n".join(lines).encode())
    lines_df = snapshots.read_lines(spark, [str(tmp_path / "x.csv")])
    assert values(lines_df, "csv_line") == sorted((line,) for line in lines)


def parse_records_sequentially(lines):
    """Merge the lines from one unbalanced quote to the next if they form a valid CSV record."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
    unbalanced_indices = [i for i, line in enumerate(lines) if line.count('"') % 2]
    records = list(lines)
    for first, last in reversed(
        list(zip(unbalanced_indices[::2], unbalanced_indices[1::2]))
    ):
        span = "\r\n".join(lines[first : last + 1])
        if re.fullmatch(f"(?:{field_pattern},)*{field_pattern}", span):
            records[first : last + 1] = [span]
    return records


def test_multiline_records_and_stray_quotes_are_handled_across_splits(
    spark, tmp_path, settings
):
    # Synthetic data: opening, closing and stray quotes in random order.
    sample_lines = [
        'a,"b',
        'c",d',
        "plain,line",
        "plain,line",
        '""',
        'x"y',
        '"q",r',
        "long" * 20,
        "",
    ]
    files = {
        f"{seed}.csv": random.Random(seed).choices(sample_lines, k=150)
        for seed in range(3)
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    settings(
        {"spark.sql.files.maxPartitionBytes": 64, "spark.sql.files.maxPartitionNum": 6}
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})

    lines_df = snapshots.read_lines(spark, [str(tmp_path / name) for name in files])
    expected = [
        (name, record)
        for name in files
        for record in parse_records_sequentially(files[name])
    ]
    assert sum(len(record) > 64 and "\r\n" in record for _, record in expected) > 3
    assert values(lines_df, "file_name", "csv_line") == sorted(expected)


def test_multiline_file_shuffle_is_proportional_to_split_count(
    spark, tmp_path, settings
):
    (tmp_path / "x.csv").write_bytes(b'7,"two\r\nlines"\r\n' * 50_000)
    settings({"spark.sql.files.maxPartitionBytes": 50_001})
    lines_df = snapshots.read_lines(spark, [str(tmp_path / "x.csv")])
    with task_figures(spark) as metrics:
        assert values(lines_df, "csv_line") == [('7,"two\r\nlines"',)] * 50_000
    assert 0 < metrics["shuffled"] < 8 * 16


@pytest.mark.parametrize("is_streamed", [False, True])
def test_file_load_matches_line_level_parsing(spark, tmp_path, warehouse, is_streamed):
    # Synthetic data: valid and malformed titles in every order, so that stray quotes pair up.
    titles = [
        "plain",
        '"cut off',
        'TV 55"',
        '"a\r\nb"',
        "a\r\nb",
        "x\uffffy",
        '"q""q"',
        '""',
    ]
    suffix = ",,,,,krakow,,,2,900,40,X"
    templates = [f"2020-11-02,{{}},A,rent,{title}{suffix}" for title in titles]
    templates += ['2020-11-02,{},A,rent,"cut off', "", f"\ufeff{templates[0]}"]
    rows = [
        {"file_name": f"s{i}_2020_11_02.csv", "csv_line": template.format(f"s{i}")}
        for i, pair in enumerate(product(templates, repeat=2))
        for template in pair
    ]
    lines_df = create_df(spark, rows, SNAPSHOT_LINES)
    parsed_rows = collect_rows(parse_snapshot_lines(lines_df))
    failed_files = {row["file_name"] for row in parsed_rows if row["problem"]}
    loadable_rows = [row for row in parsed_rows if row["file_name"] not in failed_files]
    assert {row["offer_title"] for row in loadable_rows} == {
        "plain",
        "a\r\nb",
        "x\uffffy",
        'q"q',
        None,
    }

    inbox = Folder(spark, tmp_path / "inbox")
    file_names = snapshots.write_lines(lines_df, inbox)
    if is_streamed:
        landing.stage_landing_files(inbox.path, warehouse).awaitTermination()
        outcomes = values(
            landing.build_landing_report(warehouse), "file_name", "outcome", "n_lines"
        )
        assert outcomes == [
            (name, "failed" if name in failed_files else "loaded", 2)
            for name in sorted(file_names)
        ]
    else:
        result = stage_snapshots(warehouse.adopt_snapshots(inbox.path))
        assert {day.file_name for day in result.failed} == failed_files
    assert values(warehouse.staging(), *STAGING.names) == values(
        loadable_rows, *STAGING.names
    )


def test_new_snapshot_overwrites_only_its_own_day(spark, warehouse):
    store_offers(
        warehouse,
        create_df(
            spark, [sighting("A", "11-02", 1), sighting("B", "11-03", 1)], STAGING
        ),
    )
    store_offers(warehouse, create_df(spark, [sighting("C", "11-02", 1)], STAGING))
    assert values(warehouse.snapshot_rows(), "offer_source_id") == [("B",), ("C",)]
    assert {Path(path).name for path in warehouse.snapshot_paths().values()} == {
        "demo_2020_11_02.csv",
        "demo_2020_11_03.csv",
    }


def test_snapshot_discovery_ignores_incomplete_and_misnamed_files(tmp_path, warehouse):
    (tmp_path / "in" / "demo_2020_11_02.csv" / "_temporary").mkdir(parents=True)
    for name in (
        "demo_2020_11_03.csv",
        "demo_2020_11_04.csv.tmp",
        "demo_2020_02_30.csv",
    ):
        (tmp_path / "in" / name).touch()
    days = warehouse.adopt_snapshots(str(tmp_path / "in")).snapshot_paths()
    assert [day.file_name for day in days] == ["demo_2020_11_03.csv"]
