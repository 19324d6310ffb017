import json
from pathlib import Path

import pytest

from tabflow import cli
from tabflow.passengers.tables import passenger_paths, read_unlabelled
from tabflow.plans.output import get_latest_output_path


@pytest.mark.parametrize(
    "command", [[], *([name] for name in cli.COMMANDS)], ids=" ".join
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: tabflow" in capsys.readouterr().out


def test_default_command_is_overview(spark, small_dir, capsys):
    cli.main(["--data-dir", small_dir])
    assert "Pclass3_Low" in capsys.readouterr().out


def test_hyperparameters_and_input_format_are_configurable(spark, small_dir, tmp_path):
    train_path, test_path = passenger_paths(small_dir)
    command = [
        "age-validation",
        "--train",
        train_path,
        "--test",
        test_path,
        "--output",
        str(tmp_path),
    ]
    hyperparams = [
        "age_boosted_trees=3",
        "age_boosted_rate=0.5",
        "age_boosted_depth=2",
        "age_boosted_bins=8",
    ]
    cli.main(
        [
            *command,
            "--format",
            "parquet",
            "--sizes",
            "age_shallow_trees=2",
            "classifier_rows=all",
            *hyperparams,
        ]
    )
    report = json.loads(
        Path(
            get_latest_output_path(spark, str(tmp_path)), "age_models.json"
        ).read_text()
    )
    expected = {"rounds": 3, "learning_rate": 0.5, "max_depth": 2, "bins": 8}
    assert expected.items() <= report["boosted"]["parameters"].items()
    with pytest.raises(SystemExit, match="2"):
        cli.main([*command, "--sizes", "trees=3"])


def test_train_score_and_export(spark, small_dir, tmp_path, capsys):
    train_path, test_path = passenger_paths(small_dir)
    cli.main(["train", "--train", train_path, "--output", f"{tmp_path}/trained"])
    model_path = capsys.readouterr().out.strip()
    cli.main(
        [
            "score",
            "--model",
            model_path,
            "--test",
            test_path,
            "--output",
            f"{tmp_path}/scored",
        ]
    )
    predictions_path = (
        get_latest_output_path(spark, f"{tmp_path}/scored") + "/predictions"
    )
    cli.main(
        [
            "export",
            "--predictions",
            predictions_path,
            "--file",
            f"{tmp_path}/predictions.csv",
        ]
    )

    header, *lines = (tmp_path / "predictions.csv").read_text().splitlines()
    ids = sorted(
        row.passenger_id for row in read_unlabelled(spark, small_dir).collect()
    )
    assert header == "PassengerId,Survived"
    assert [line[:-2] for line in lines] == list(map(str, ids))
    assert {line[-2:] for line in lines} == {",0", ",1"}
