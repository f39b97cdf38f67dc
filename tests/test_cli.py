"""End-to-end tests for the command-line interface."""

import pytest

from shelfscope.cli import main
from shelfscope.sources.csv_files import write_catalog
from shelfscope.sources.results import ResultStore
from tests.support.tables import SAMPLE_GAMES, create_dataframe


@pytest.fixture(scope="module")
def csv_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cli") / "csv")
    write_catalog(
        create_dataframe(spark, "games", SAMPLE_GAMES).drop("row_no").coalesce(1), path
    )
    return path


@pytest.mark.parametrize(
    ("command", "options", "printed"),
    [
        ("browse", "--columns name price", "|12|Anamelongertha...|NULL|"),
        ("browse", "--rows 1 --vertical", "|1|2|name|Alpha|"),
        ("lookup", "007 --columns name price", "|Eta|9900|"),
        ("cluster", "-k 3 --method stable", "|Delta|1999|500|50|Cluster3|19.99|500.0|"),
        ("cluster", "--features price", "|4.99|4.99|"),
        ("trend", "--plausible-years", "|point|2|2020.0|0.0|"),
        ("trend", "", "|line|99|2023.0|3.7"),
    ],
)
def test_csv_catalog_commands_print_expected_rows(
    csv_path, capsys, command, options, printed
):
    main([command, csv_path, *options.split()])
    assert printed in capsys.readouterr().out.replace(" ", "")


def test_analyze_saves_results_for_hover_command(spark, csv_path, tmp_path, capsys):
    main(["analyze", csv_path, str(tmp_path), "-k", "3"])
    assert ResultStore(spark, str(tmp_path)).read("centres").count() == 3
    main(["hover", str(tmp_path), "19.99", "520"])
    assert "Epsilon" in capsys.readouterr().out


def test_import_saves_catalog(spark, csv_path, tmp_path):
    main(["import", csv_path, str(tmp_path)])
    assert ResultStore(spark, str(tmp_path)).read("catalog").count() == len(
        SAMPLE_GAMES
    )


def test_jobs_are_listed_and_run_by_name(spark, sample_dir, tmp_path, capsys):
    main(["jobs"])
    job_names = capsys.readouterr().out.splitlines()
    assert {"release_trend_line", "stream_kmeans"} < {
        *job_names
    } and "preset_clustering" not in job_names
    main(["run", "release_trend_line", sample_dir, "--save", str(tmp_path / "line")])
    assert spark.read.parquet(str(tmp_path / "line")).count() == 100


def test_run_accepts_job_parameters(spark, sample_dir, tmp_path):
    cli_args = [
        "--set",
        "model_name=k2",
        "--set",
        "n=3",
        "--save",
        str(tmp_path / "out"),
    ]
    main(["run", "cluster_representatives", sample_dir, *cli_args])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2 * 3


def test_invalid_arguments_exit_with_error_message(csv_path, sample_dir, capsys):
    with pytest.raises(SystemExit):
        main(["analyze"])
    assert "csv_path" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="unknown columns"):
        main(["browse", csv_path, "--columns", "nope"])
    for job in ("release_trend", "stream_release_trend"):
        with pytest.raises(SystemExit, match="games.parquet"):
            main(["run", job, csv_path])
    with pytest.raises(SystemExit, match="does not take"):
        main(["run", "release_trend", sample_dir, "--output-dir", "unused"])
