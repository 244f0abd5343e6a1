import pytest

from flatledger.cli import main
from flatledger.schemas import PAGES, PLACES
from tests.support import RENT_LISTING, card_html, page, values, write_parquet


def test_run_status_and_report_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "start.txt").write_text(RENT_LISTING + "\n")
    place = {"slug": "krakow", "is_selected": True, "is_expandable": True}
    warehouse = str(tmp_path / "warehouse")
    crawl_args = [
        *(
            "--pages",
            write_parquet(tmp_path / "pages.parquet", [page(1, card_html())], PAGES),
        ),
        *("--places", write_parquet(tmp_path / "places.parquet", [place], PLACES)),
        *("--start-urls", str(tmp_path / "start.txt")),
    ]

    main(["run", warehouse, "--day", "2020-11-02", *crawl_args])
    assert "extracted: 1, staged: 1, failed: 0, merged: 1" in capsys.readouterr().out
    main(["status", warehouse])
    assert "|merged|" in capsys.readouterr().out.splitlines()[3]
    main(["report", warehouse, "--month", "11", "--output", str(tmp_path / "report")])
    report = spark.read.parquet(str(tmp_path / "report"))
    assert values(report, "city", "area_category", "avg_price") == [
        ("kraków", "38-60", 2500)
    ]


def test_resume_exits_with_error_on_failed_snapshot(spark, tmp_path):
    (tmp_path / "demo_2020_11_02.csv").write_bytes(b"too,short\r\n")
    main(["adopt", str(tmp_path / "warehouse"), "--snapshots", str(tmp_path)])
    with pytest.raises(SystemExit, match="demo_2020_11_02.csv"):
        main(["resume", str(tmp_path / "warehouse")])


def test_inbox_file_is_ingested_and_included_in_history_export(spark, tmp_path):
    warehouse, inbox, export = (
        str(tmp_path / name) for name in ("warehouse", "inbox", "export")
    )
    (tmp_path / "inbox").mkdir()
    record = b"2020-11-02,demo,A,,,,,,,,,,2,900,40,\r\n"
    (tmp_path / "inbox" / "demo_2020_11_02.csv").write_bytes(record)

    main(["watch", warehouse, inbox])
    main(["resume", warehouse])
    main(["history", warehouse, "--output", export])
    assert values(spark.read.parquet(export), "offer_source_id", "price") == [
        ("A", 900)
    ]


def test_runs_query_by_name(spark, data_dir, capsys):
    main(["query", "high_water_mark", data_dir])
    assert "1990-01-01" in capsys.readouterr().out


def test_rejects_incomplete_crawl_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["run", "anywhere", "--pages", "pages.parquet"])
    assert "go together" in capsys.readouterr().err
