import pandas as pd

from tabloom.cli import main


def test_invalid_arguments_print_error_and_return_nonzero_exit_code(
    spark, data_dir, capsys
):
    assert main(["train_voting_regressor", data_dir, "--members"]) == 1
    assert "at least one member" in capsys.readouterr().err
