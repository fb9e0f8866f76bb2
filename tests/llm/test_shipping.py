"""Test that operators run on executors that do not have the package installed."""

import os
import subprocess
import sys
from pathlib import Path

import domicile

PROGRAM = """
import sys

sys.path.insert(0, sys.argv[1])
from domicile.llm.fingerprints import with_fingerprints
from domicile.session import build_session

settings = {"spark.master": "local", "spark.ui.enabled": "false", "spark.checkpoint.dir": "."}
docs = build_session("shipping", settings).sql("SELECT 'some words' AS text")
print(len(with_fingerprints(docs).first().fingerprint))
"""


def test_package_is_shipped_to_workers_despite_empty_directory_with_same_name(tmp_path):
    (tmp_path / "domicile").mkdir()
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", PROGRAM, Path(domicile.__file__).parents[1]]
    result = subprocess.run(
        command, cwd=tmp_path, env=environment, capture_output=True, timeout=300
    )
    assert result.stdout.split()[-1:] == [b"256"], result.stderr[-2000:]
