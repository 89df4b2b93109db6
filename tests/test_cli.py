import pytest

from keepsight.cli import BAD_INPUT, CHECK_FAILED, main
from keepsight.modeling.fitting import random_forest
from keepsight.plans import reports
from keepsight.sources.tables import table_path
from tests.support import assert_same_rows, run_sql, read_table_rows, write_files

pytestmark = pytest.mark.usefixtures("spark")


def test_downstream_commands_read_loaded_tables(tmp_path, awkward_folder, capsys):
    data_folder = str(tmp_path / "data")
    assert main(["load", table_path(awkward_folder, "export_files"), data_folder]) == 0
    assert main(["validate", data_folder, "--strict"]) == CHECK_FAILED
    assert main(["features", data_folder, str(tmp_path / "features")]) == 0
    assert "of 55 columns" in capsys.readouterr().out


def test_query_writes_result_to_output_path(spark, tmp_path, awkward_folder):
    assert (
        main(
            [
                "query",
                "target_distribution",
                awkward_folder,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql("target_distribution", awkward_folder),
    )


def test_failed_check_and_bad_input_return_distinct_exit_codes(tmp_path, capsys):
    folder = write_files(tmp_path, {"sums.txt": "abc gone.csv\n"})
    assert main(["verify", f"{folder}/sums.txt", folder]) == CHECK_FAILED
    assert main(["train", folder, f"{folder}/out"]) == BAD_INPUT
    assert "Table accounts not found" in capsys.readouterr().err


def test_output_folder_with_unrelated_files_is_not_overwritten(
    tmp_path, awkward_folder
):
    folder = write_files(tmp_path, {"thesis.txt": "only copy"})
    assert (
        main(["query", "target_distribution", awkward_folder, "--output", folder])
        == BAD_INPUT
    )
    assert (tmp_path / "thesis.txt").read_text() == "only copy"


def test_model_report_writes_all_four_sections(spark, tmp_path, awkward_folder):
    reports.write_model_report(
        spark,
        awkward_folder,
        str(tmp_path),
        {"Few trees": random_forest(8)},
        "Few trees",
    )
    row_counts = {
        path.stem: len(read_table_rows(tmp_path, path.stem))
        for path in tmp_path.iterdir()
    }
    assert row_counts == {
        "split_overview": 3,
        "model_metrics": 2,
        "test_confusion_matrices": 4,
        "driver_summary": 15,
    }
