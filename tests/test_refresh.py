"""End-to-end tests for the full refresh and initial load into Parquet and database targets."""

import csv
import json
import uuid

import pytest

from filmloom import cli
from filmloom.audits.sources import catalog_type_failures
from filmloom.plans.movies import MOVIE_COLUMNS
from filmloom.sources.stores import ParquetStore
from filmloom.sources.tables import CATALOG_COLUMNS
from tests.support import infobox, listing

OVERVIEW = 'She said "no",\nthen left\\'

INFOBOXES = [
    infobox(1),
    infobox(1, {"Budget": "$9 million"}),
    infobox(2),
    infobox(3),
    infobox(4),
]
CATALOG_ROWS = [
    listing(1, budget="0", overview=OVERVIEW),
    listing(2, release_date="1950-01-01"),
    listing(3, budget="soon"),
    listing(4, adult="True"),
]
RATINGS_CSV = (
    "movieId,userId,rating,timestamp\n1,1,4.0,5\n1,2,4.0,5\n1,NA,3.25,5\n9,1,1.0,\n"
)


@pytest.fixture
def paths(tmp_path):
    """Write three source files. Both CSVs have reordered columns, and the catalog has an extra one."""
    files = [tmp_path / name for name in ("films.json", "catalog.csv", "ratings.csv")]
    files[0].write_text("[" + ",\n".join(INFOBOXES) + "]")
    with files[1].open("w") as file:
        writer = csv.DictWriter(
            file, ["status", *CATALOG_COLUMNS[::-1]], lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(CATALOG_ROWS)
    files[2].write_text(RATINGS_CSV)
    return [str(file) for file in files]


@pytest.fixture
def folder(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "target"))


@pytest.fixture(params=["folder", "database"])
def target(request):
    return request.getfixturevalue(request.param)


def test_cli_refresh_query_and_list_commands(
    spark, tmp_path, paths, folder, odd_dir, capsys
):
    source_args = [
        f"--{name}={path}"
        for name, path in zip(("infoboxes", "catalog", "ratings"), paths)
    ]
    cli.main(["refresh", *source_args, f"--target={folder.root}"])
    assert folder.read("movies_w_ratings").count() == 2

    cli.main(
        ["query", "rating_histogram", f"--data={odd_dir}", f"--output={tmp_path}/bins"]
    )
    assert spark.read.parquet(f"{tmp_path}/bins").count() == 10

    cli.main(["list"])
    assert "rating_histogram" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query"):
        cli.main(["query", "unknown", f"--data={odd_dir}"])
