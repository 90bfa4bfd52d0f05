"""Tests for running jobs by name from the command line."""

from pathlib import Path

import pytest

from hazeline import __main__ as command_line


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda *_: spark)


def test_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["epa_index", "--data-dir", "tables", "--model-dir", "model"])
    assert "epa_index does not take --model-dir" in capsys.readouterr().err


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in command_line.discover_jobs() if f"`{name}`" not in readme
    ] == []
