"""Tests for CSV I/O and raw record parsing. All malformed input here is synthetic."""

import csv
import io
import random

import hypothesis
import pytest
from hypothesis import HealthCheck, given
from hypothesis import strategies as st

from shelfscope.plans.analysis import plot_trend
from shelfscope.plans.ingest import import_csv, load_catalog, malformed_export_records
from shelfscope.plans.ingest_sql import CATALOG_AFTER_CSV_ROUND_TRIP
from shelfscope.schema import CATALOG_COLUMNS
from shelfscope.sources.csv_files import (
    load_csv,
    read_catalog,
    read_games,
    write_catalog,
)
from shelfscope.sources.csv_records import parse_records
from shelfscope.sources.results import ResultStore
from shelfscope.sources.tables import read_table
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.csv_rules import build_expected_games
from tests.support.tables import create_dataframe, read_rows, write_tables

HEADER = ",".join(["appID", *CATALOG_COLUMNS[1:]])
PARALLELISM_CONF_KEY = "spark.sql.leafNodeDefaultParallelism"

special_text_strategy = st.text(
    st.sampled_from('",\r\n\\ \t#\0\ufeff') | st.characters(codec="utf-8")
)
text_pairs_strategy = st.lists(
    st.tuples(special_text_strategy, special_text_strategy), min_size=40, max_size=60
)
fast_hypothesis_settings = hypothesis.settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def format_csv_record(**values: str) -> str:
    """Format the values as one CSV record, quoted by Python's ``csv.writer``."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow([values.get(name, "") for name in CATALOG_COLUMNS])
    return buffer.getvalue().removesuffix("\r\n")


@pytest.fixture(params=[150, 10**7], ids=["many blocks", "one block"])
def any_block_size(request, settings):
    settings({"spark.sql.files.maxPartitionBytes": request.param})


@pytest.fixture
def text_scans(spark, monkeypatch, capsys) -> list[str]:
    """Record the parallelism setting in effect for each checkpointed text file scan."""
    scans, dataframe_class = [], type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def record_and_checkpoint(df):
        df.explain()
        parallelism = spark.conf.get(PARALLELISM_CONF_KEY, None)
        scans.extend([parallelism] * capsys.readouterr().out.count("FileScan text"))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", record_and_checkpoint)
    return scans


def write_files(directory, files: dict[str, str]) -> str:
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def get_total_bytes_read(spark) -> int:
    """Return the total bytes the session has read from files so far, including checkpoints."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def generate_long_names() -> list[str]:
    """Generate random names that dominate the record size and do not compress in a checkpoint."""
    rng = random.Random(3)
    return [rng.randbytes(5000).hex() for _ in range(200)]


def measure_read_amplification(spark, directory, names: list[str]) -> int:
    """Validate and load a CSV file of games with these names; return bytes read over file size."""
    content = "\n".join([HEADER, *[format_csv_record(name=name) for name in names]])
    path = write_files(directory, {"a.csv": content})
    bytes_before = get_total_bytes_read(spark)
    assert collect_sorted_rows(read_games(spark, path), "row_no", "name") == list(
        enumerate(names, start=1)
    )
    return (get_total_bytes_read(spark) - bytes_before) // len(content)


def make_export_records(texts: list[str]) -> list[dict]:
    return [
        {"record_id": i, "file_name": "a.csv", "record_text": t}
        for i, t in enumerate(texts)
    ]


@fast_hypothesis_settings
@given(text_pairs_strategy)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, pairs):
    path = str(tmp_path_factory.mktemp("csv") / "catalog")
    games = [
        {"appid": i, "name": a, "header_image": b} for i, (a, b) in enumerate(pairs)
    ]
    write_catalog(create_dataframe(spark, "games", games).drop("row_no"), path)
    actual = collect_sorted_rows(
        read_catalog(spark, path), "appid", "name", "header_image"
    )
    assert actual == [(i, a or None, b or None) for i, (a, b) in enumerate(pairs)]


@fast_hypothesis_settings
@given(text_pairs_strategy)
def test_parse_records_preserves_arbitrary_text(spark, pairs):
    records = make_export_records(
        [format_csv_record(name=a, header_image=b) for a, b in pairs]
    )
    parsed_df = parse_records(create_dataframe(spark, "export_records", records))
    expected = [(i, "loaded", a or None, b or None) for i, (a, b) in enumerate(pairs)]
    assert (
        collect_sorted_rows(parsed_df, "record_id", "status", "name", "header_image")
        == expected
    )


@pytest.mark.parametrize(
    ("block_bytes", "broadcast_rows"), [(700, 999), (700, 0), (10**7, 999)]
)
def test_records_are_parsed_and_numbered_across_block_boundaries(
    spark, settings, monkeypatch, tmp_path, block_bytes, broadcast_rows
):
    monkeypatch.setattr("shelfscope.sources.csv_scan.BROADCAST_ROWS", broadcast_rows)
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(2)
    names = [
        "".join(rng.choices('ab",\r\n\n🎲', k=rng.randrange(60))) for _ in range(210)
    ]
    names[50], names[150] = 'spans "many" blocks\n' * 200, "one long line " * 200
    records = [format_csv_record(name=name, header_image=name[:5]) for name in names]
    files = {
        "b+ é.csv": "\r\n".join([HEADER, *records[30:180], '1,"cut\noff']),
        "a.csv": "\n".join(["", HEADER, *records[:30], "", format_csv_record()]),
        "B.csv": "\r".join(
            [HEADER.upper(), *records[180:200], 'stray"', *records[200:]]
        ),
    }
    games_df = load_csv(spark, write_files(tmp_path, files)).games
    expected = build_expected_games(files)
    assert (
        collect_sorted_rows(games_df, "row_no", "file_name", "name", "header_image")
        == expected
    )
    assert len(expected) == 201


def test_parallel_import_of_single_file_is_lossless(
    spark, settings, data_dir, tmp_path
):
    games_df = read_table(spark, data_dir, "games").drop("row_no")
    write_catalog(games_df.coalesce(1), str(tmp_path / "csv"))
    settings({"spark.sql.files.maxPartitionBytes": 50_000})
    imported_df = import_csv(spark, str(tmp_path / "csv"))
    assert_matches_sql(
        imported_df.drop("row_no", "file_name"), data_dir, CATALOG_AFTER_CSV_ROUND_TRIP
    )
    assert collect_sorted_rows(imported_df, "row_no") == [
        (i + 1,) for i in range(games_df.count())
    ]


def test_every_record_is_loaded_or_quarantined(spark, any_block_size, tmp_path):
    first, second, third = (
        format_csv_record(appid=str(i), name=f"{i} disk") for i in (1, 2, 3)
    )
    unclosed_quote = second.replace("2 disk", '"2 disk')
    stray_quote = second.replace("2 disk", '2" or 3" disk')
    files = {
        "a.csv": [
            "",
            HEADER,
            first,
            "export failed",
            second[:-1],
            HEADER,
            second + ",",
            third,
        ],
        "b.csv": [HEADER, first, unclosed_quote, third],
        "c.csv": [HEADER, first, stray_quote, third],
        "d.csv": [first, HEADER, second],
        "e.csv": [],
    }
    (tmp_path / "in").mkdir()
    path = write_files(
        tmp_path / "in", {name: "\n".join(lines) for name, lines in files.items()}
    )
    games_df = import_csv(spark, path, str(tmp_path / "out"))
    expected = [(1, "a.csv", 1), (2, "a.csv", 3), (3, "b.csv", 1), (4, "c.csv", 1)]
    assert collect_sorted_rows(games_df, "row_no", "file_name", "appid") == expected
    quarantined_df = ResultStore(spark, str(tmp_path / "out")).read("set_aside")
    assert quarantined_df.orderBy("file_name", "position").drop(
        "position"
    ).collect() == [
        *[
            ("a.csv", "field_count", text)
            for text in ("export failed", second[:-1], second + ",")
        ],
        ("b.csv", "quoting", f"{unclosed_quote}\n{third}\n"),
        ("c.csv", "quoting", stray_quote),
        ("c.csv", "after_quoting", third),
        *[("d.csv", "no_header", text) for text in files["d.csv"]],
    ]


def test_unparseable_numbers_become_null_and_row_order_is_preserved(
    spark, any_block_size, tmp_path
):
    first = format_csv_record(appid="9", name='a, "b"', price="free")
    second = format_csv_record(appid="3", price="99")
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join([HEADER, first, "", second]).encode("utf-8-sig")
    )
    games_df = read_games(spark, str(tmp_path)).orderBy("row_no")
    assert games_df.select("appid", "name", "price").collect() == [
        (9, 'a, "b"', None),
        (3, None, 99),
    ]


def test_rejects_unclosed_quote_spanning_later_rows(spark, any_block_size, tmp_path):
    lines = [
        HEADER,
        format_csv_record(name="open").replace("open", '"open'),
        *[format_csv_record(name="next")] * 20,
    ]
    with pytest.raises(ValueError, match=r"a.csv is damaged \(quoting\)"):
        read_games(spark, write_files(tmp_path, {"a.csv": "\n".join(lines)}))


def test_supports_custom_delimiter(spark, tmp_path):
    content = f"{HEADER}\n{format_csv_record(appid='1', name='A')}".replace(
        ",", "|"
    ).replace("A", "A, B")
    catalog_df = read_catalog(
        spark, write_files(tmp_path, {"a.txt": content}), delimiter="|"
    )
    assert collect_sorted_rows(catalog_df, "appid", "name") == [(1, "A, B")]


@pytest.mark.parametrize(
    "header",
    [HEADER.replace("price,initial_price", "initial_price,price"), HEADER + ",extra"],
)
def test_rejects_file_with_mismatched_header(spark, any_block_size, tmp_path, header):
    files = {
        "good.csv": f"{HEADER}\n{format_csv_record(appid='1')}",
        "bad.csv": f"{header}\n{format_csv_record()}",
    }
    with pytest.raises(ValueError, match="bad.csv"):
        read_games(spark, write_files(tmp_path, files))


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    malformed = ["", format_csv_record(appid="2") + ",extra", '3,"cut off']
    records = make_export_records(
        [HEADER, format_csv_record(appid="1", price="19.99"), *malformed]
    )
    output_dir = str(tmp_path / "out")
    load_catalog(
        spark, write_tables(tmp_path / "in", export_records=records), output_dir
    )

    store = ResultStore(spark, output_dir)
    assert collect_sorted_rows(
        store.read("catalog"), "record_id", "appid", "price"
    ) == [(1, 1, None)]
    assert collect_sorted_rows(store.read("malformed")) == [
        (i, "a.csv", t) for i, t in enumerate(malformed, 2)
    ]


def find_parse_error(text: str) -> tuple[str, int] | None:
    """Parse a record character by character; return (error type, field number), or None if valid."""
    state, field_no = "start", 1
    for char in text:
        if state == "quoted":
            state = "closed" if char == '"' else state
        elif char == ",":
            state, field_no = "start", field_no + 1
        elif char == '"' and state in ("start", "closed"):
            state = "quoted"
        elif char in '"\r\n' or state == "closed":
            return "stray_character", field_no
        else:
            state = "plain"
    if state == "quoted":
        return "unclosed_quote", field_no
    if field_no == len(CATALOG_COLUMNS):
        return None
    return "field_count" if text else "empty", field_no


def test_reports_parse_error_for_every_malformed_record(spark, data_dir):
    expected = [
        (row["record_id"], row["file_name"], *error)
        for row in read_rows(data_dir, "export_records")
        if (error := find_parse_error(row["record_text"]))
    ]
    assert collect_sorted_rows(malformed_export_records(spark, data_dir)) == sorted(
        expected
    )


def test_unclosed_quote_spanning_rest_of_file_is_quarantined_in_chunks(
    spark, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": 700})
    monkeypatch.setattr("shelfscope.sources.csv_scan.MAX_RECORD_BYTES", 1000)
    tail = '1,"open\n' + f"{format_csv_record(appid='2')}\n" * 200
    result = load_csv(
        spark,
        write_files(tmp_path, {"a.csv": f"{HEADER}\n{format_csv_record()}\n{tail}"}),
    )
    chunks = [row.record_text for row in result.set_aside.orderBy("position").collect()]
    assert (
        result.games.count() == 1
        and "".join(chunks) == tail
        and max(map(len, chunks)) < 1000
    )


def test_validation_and_row_numbering_share_one_pass(spark, tmp_path):
    assert 1 <= measure_read_amplification(spark, tmp_path, generate_long_names()) <= 5


def test_skipped_records_leave_no_gaps_in_row_numbers(spark, any_block_size, tmp_path):
    game = format_csv_record(appid="1", name="same")
    blank = format_csv_record()
    too_short = '1,"' + "two\n" * 90 + '"'
    mixed_records = [HEADER, game, game, "", HEADER, blank, "x", blank, too_short, game]
    files = {
        "a.csv": "\n".join([*mixed_records, 'stray "quotes"', *mixed_records]),
        "b.csv": "\n".join([too_short, *mixed_records]),
        "c.csv": HEADER,
        "d.csv": "",
        "e.csv": "\n".join(mixed_records),
    }
    games_df = load_csv(spark, write_files(tmp_path, files)).games
    expected = build_expected_games(files)
    assert (
        collect_sorted_rows(games_df, "row_no", "file_name", "name", "header_image")
        == expected
    )
    assert len(expected) == 10


def test_games_after_oversized_record_in_same_block_are_not_numbered(
    spark, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    monkeypatch.setattr("shelfscope.sources.csv_scan.MAX_RECORD_BYTES", 1000)
    lines = [
        HEADER,
        format_csv_record(name="before"),
        format_csv_record(name="endless\n" * 400),
        format_csv_record(name="after"),
    ]
    files = {
        "a.csv": "\n".join(lines),
        "b.csv": f"{HEADER}\n{format_csv_record(name='next')}",
    }
    games_df = load_csv(spark, write_files(tmp_path, files)).games
    assert collect_sorted_rows(games_df, "row_no", "name") == [
        (1, "before"),
        (2, "next"),
    ]


def test_rejects_file_with_one_short_record_among_valid_records(
    spark, any_block_size, tmp_path
):
    lines = [HEADER, *[format_csv_record()] * 20, "1,short", format_csv_record()]
    with pytest.raises(
        ValueError, match=r"a.csv is damaged \(field_count\) at '1,short'"
    ):
        read_games(spark, write_files(tmp_path, {"a.csv": "\n".join(lines)}))


@pytest.mark.parametrize("name", ["no quotes", 'a "long"\ntext\n\nin, lines', ""])
def test_valid_multi_block_file_is_scanned_once(
    spark, settings, text_scans, tmp_path, name
):
    settings({"spark.sql.files.maxPartitionBytes": 700})
    path = write_files(
        tmp_path, {"a.csv": "\n".join([HEADER, *[format_csv_record(name=name)] * 150])}
    )
    games = collect_sorted_rows(read_games(spark, path), "row_no", "appid", "name")
    assert games == [(i + 1, None, name or None) for i in range(150)]
    assert len(text_scans) == 1


@pytest.mark.parametrize("broadcast_rows", [999, 0])
def test_blocks_with_ambiguous_quote_state_are_rescanned(
    spark, settings, monkeypatch, text_scans, tmp_path, broadcast_rows
):
    monkeypatch.setattr("shelfscope.sources.csv_scan.BROADCAST_ROWS", broadcast_rows)
    settings({"spark.sql.files.maxPartitionBytes": 700})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    embedded_csv = f"{format_csv_record(name='quoted')}\n" * 80
    names = ["\n" * 2000, "plain", embedded_csv, *[",\n,", "plain"] * 50, 'the "end"']
    path = write_files(
        tmp_path,
        {"a.csv": "\n".join([HEADER, *[format_csv_record(name=n) for n in names]])},
    )
    assert collect_sorted_rows(read_games(spark, path), "row_no", "name") == list(
        enumerate(names, start=1)
    )
    assert text_scans == [str(spark.sparkContext.defaultParallelism)] * 2
    assert spark.conf.get(PARALLELISM_CONF_KEY, None) is None


@pytest.mark.parametrize(
    ("dates", "counts", "line_ends"),
    [
        ([], [], []),
        (["", "TBA"], [], []),
        (["2020", "2020", ""], [2], []),
        (["2020", "", "TBA", *["2022/1/5"] * 5], [1, 0, 5], [-46, 6]),
    ],
)
def test_plot_trend_handles_missing_and_duplicate_dates(
    spark, tmp_path, dates, counts, line_ends
):
    lines = [
        HEADER,
        *[format_csv_record(appid="1", release_date=date) for date in dates],
    ]
    plot_rows = plot_trend(
        spark, write_files(tmp_path, {"a.csv": "\n".join(lines)})
    ).collect()
    point_rows = plot_rows[: len(counts)]
    line_rows = plot_rows[len(counts) :]
    assert point_rows == [
        ("point", i, 2020 + i, count) for i, count in enumerate(counts)
    ]
    assert [(row.kind, row.i) for row in line_rows] == [
        ("line", i) for i in range(100) if line_ends
    ]
    assert [row.y for row in line_rows[::99]] == pytest.approx(line_ends)


def test_checkpointed_records_are_read_once_to_validate_and_once_to_parse(
    spark, tmp_path
):
    assert 1 <= measure_read_amplification(spark, tmp_path, generate_long_names()) <= 2


def test_blank_and_duplicate_records_each_get_a_row_number(
    spark, any_block_size, tmp_path
):
    names = [None, None, "same", "same", *["two\nlines" * 40] * 3] * 3
    content = "\n".join(
        [
            HEADER,
            *[
                format_csv_record(name=name) if name else format_csv_record()
                for name in names
            ],
        ]
    )
    games_df = read_games(
        spark, write_files(tmp_path, {"a.csv": content, "b.csv": content})
    )
    assert collect_sorted_rows(games_df, "row_no", "name") == list(
        enumerate(names * 2, start=1)
    )
