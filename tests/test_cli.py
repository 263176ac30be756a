"""Tests for the CLI and the shared workspace folder, using synthetic call data."""

import json
from types import SimpleNamespace

import pytest

from callweave.cli import main
from callweave.schemas import CALL_COLUMNS
from callweave.workspace import get_shared_folder


def test_load_and_query(spark, tmp_path, word_list, capsys):
    landing = tmp_path / "landing"
    store = str(tmp_path / "store")
    words = str(tmp_path / "words")
    landing.mkdir()
    (landing / "a.csv").write_text(
        ",".join(CALL_COLUMNS) + "\n,a.wav,Renew POL5. Good.,,3\n"
    )
    word_list.write.parquet(words)
    main(["load", "--landing", str(landing), "--store", store, "--words", words])
    assert json.loads(capsys.readouterr().out)["enriched_rows"] == 1

    statement = """
        SELECT call_details:PolicyNumber::STRING AS policy, intent_of(raw_conversation) AS intent
        FROM enriched_calls
    """
    main(["sql", statement, "--store", store, "--output", f"{tmp_path}/out"])
    assert tuple(spark.read.parquet(f"{tmp_path}/out").first()) == (
        "POL5",
        "Policy Renewal",
    )


def test_rejects_nonexistent_folders(spark, tmp_path):
    missing_dir = str(tmp_path / "typo")
    with pytest.raises(SystemExit, match="no CSV files"):
        main(
            [
                "load",
                "--landing",
                missing_dir,
                "--store",
                missing_dir,
                "--words",
                missing_dir,
                "--mode",
                "replace",
            ]
        )
    with pytest.raises(SystemExit, match="no call tables"):
        main(["sql", "SELECT 1", "--store", missing_dir])


def test_list_and_run_jobs(spark, sample_dir, capsys):
    main(["jobs"])
    assert "\ncall_intent: " in capsys.readouterr().out
    main(["run", "call_intent", "--data", sample_dir])
    assert "General Inquiry" in capsys.readouterr().out


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
