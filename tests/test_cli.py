"""Tests for the CLI and settings parsing."""

from datetime import date

import pytest

from dialyield.cli import main
from dialyield.jobs import JOBS
from dialyield.settings import DEFAULTS, Rollup, Settings
from tests.support import to_sorted_tuples


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"{name}: " in stdout for name in JOBS)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [(["segment_tiers", "--set", "size=3"], "no parameters")],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--input", "nowhere"])
    assert message in capsys.readouterr().err


def test_settings_override_only_specified_keys():
    settings = Settings.from_dict(
        {
            "scope": {"attempts_since": date(2026, 1, 1)},
            "curves": {"rollups": [{"name": "Both", "products": ["A", "B"]}]},
        }
    )
    assert settings.scope.attempts_since == date(2026, 1, 1)
    assert settings.curves.rollups == (Rollup("Both", ("A", "B")),)
    assert (settings.scope.time_zone, settings.staffing) == (
        DEFAULTS.scope.time_zone,
        DEFAULTS.staffing,
    )
    with pytest.raises(ValueError, match="timezone"):
        Settings.from_dict({"scope": {"timezone": "UTC"}})
