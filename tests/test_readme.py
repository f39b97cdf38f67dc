"""Test that the README lists every job and that its Python examples run."""

import re
from pathlib import Path

from shelfscope.cli import discover_jobs, main
from shelfscope.sources.csv_files import write_catalog
from tests.support.tables import SAMPLE_GAMES, create_dataframe, write_tables

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    assert [name for name in discover_jobs() if f"| `{name}` |" not in README] == []


def test_python_examples_run(spark, tmp_path, capsys):
    write_catalog(
        create_dataframe(spark, "games", SAMPLE_GAMES).drop("row_no"),
        tmp_path / "catalog.csv",
    )
    write_tables(tmp_path / "tables", games=SAMPLE_GAMES)
    main(["analyze", str(tmp_path / "catalog.csv"), str(tmp_path / "results")])

    code = "".join(re.findall(r"```python\n(.*?)```", README, re.DOTALL))
    namespace = {}
    exec(
        re.sub(r'"(catalog.csv|tables/|results/)"', rf'"{tmp_path}/\1"', code),
        namespace,
    )
    assert namespace["points"].count() == namespace["report"].count() == 9
    assert "Cluster 4" in capsys.readouterr().out
