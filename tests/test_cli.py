"""The command-line runner runs a job by name and writes or counts its result."""

import pytest

from weatherlake.__main__ import main


def test_unknown_job_is_refused(sf001):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf001])
