import datetime as dt

import pytest

from downrange import cli
from downrange.plans.launches import table
from downrange.plans.sites import sql
from downrange.sources.outputs import StoredTable
from tests.support.compare import assert_matches_sql


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(cli.discover_jobs()) <= set(help_tokens)
    assert "load_examples" not in help_tokens


def test_shows_and_saves_report(spark, tiny_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["launch_sites", tiny_dir, "--save-result", str(tmp_path), "--show", "2"])
    assert "only showing top 2 rows" in capsys.readouterr().out
    assert_matches_sql(
        StoredTable(spark, str(tmp_path)).read(), tiny_dir, sql.LAUNCH_SITES
    )
