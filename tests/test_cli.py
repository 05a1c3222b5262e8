"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest
from panelcast.cli import build_parser, find_jobs


def test_rejects_unsupported_job_option():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["weekly_trend", "tables", "--holdout", "4"])


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    usage = build_parser().format_help()
    assert [
        name for name in find_jobs() if name not in usage or f"`{name}`" not in readme
    ] == []
