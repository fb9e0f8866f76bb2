import inspect
import re
from pathlib import Path

import pytest

from domicile import catalog
from domicile.cli import main
from domicile.plans.matching.places import shared_addresses
from domicile.sources.tables import NOTICES, VERSIONS
from tests.support import assert_matches_sql


@pytest.mark.parametrize(("name", "job"), catalog.discover_jobs().items())
def test_required_job_parameters_have_cli_options(capsys, name, job):
    with pytest.raises(SystemExit):
        main(["job", name, "--help"])
    usage = capsys.readouterr().out
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.default is parameter.empty:
            assert f"--{parameter.name.replace('_', '-')} " in usage


def test_query_result_is_saved_as_parquet(spark, awkward_dir, at):
    main(
        ["query", "shared_addresses", "--data-dir", awkward_dir, "--save", at("saved")],
        spark,
    )
    assert_matches_sql(spark.read.parquet(at("saved")), shared_addresses, awkward_dir)


def test_read_command_shows_job_output(spark, awkward_dir, at, capsys):
    path_args = ["--versions", VERSIONS.path(awkward_dir), "--output", at("snapshots")]
    main(
        ["job", "store_snapshots", *path_args, "--dates", "2023-05-17", "--show", "0"],
        spark,
    )
    main(["read", "--table", at("snapshots"), "--show", "1"], spark)
    assert capsys.readouterr().out.count("2023-05-17") == 1


def test_cli_options_configure_stream_trigger(spark, awkward_dir, at):
    path_args = [
        "--notices",
        NOTICES.path(awkward_dir),
        "--output",
        at("out"),
        "--checkpoint",
        at("c"),
    ]
    main(
        [
            "job",
            "count_notices_daily",
            *path_args,
            "--files-per-delivery",
            "2",
            "--show",
            "0",
        ],
        spark,
    )
    assert len(list(Path(at("c"), "commits").glob("[0-9]"))) == 2


def test_docs_list_every_job_and_query():
    catalog_doc = (Path(__file__).parents[1] / "docs" / "catalog.md").read_text(
        encoding="utf-8"
    )
    documented_names = re.findall(r"^\| `(\w+)`", catalog_doc, re.MULTILINE)
    assert sorted(documented_names) == sorted(
        [*catalog.discover_jobs(), *catalog.queries()]
    )
