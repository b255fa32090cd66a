"""End-to-end tests for the CLI commands."""

import pyarrow.parquet as pq
import pytest

from tests.awkward import to_csv_text
from tests.support import make_record
from tillhouse.cli import main


@pytest.fixture
def tillhouse(spark, capsys):
    def run_cli(*args: object, status: int = 0) -> str:
        assert main(list(map(str, args))) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_runs_pipeline_commands_in_sequence(tillhouse, tmp_path):
    export_file = tmp_path / "export.csv"
    warehouse = tmp_path / "warehouse"
    salt_file = tmp_path / "salt"
    export_file.write_text(
        to_csv_text([make_record(1), make_record(2, quantity="30", total_amount="270")])
    )
    # Dummy salt for this test.
    salt_file.write_text("pepper\n")
    options = ("--outlier-threshold", 50, "--salt-file", salt_file)

    tillhouse(*options, "init", warehouse)
    assert "sales_raw is empty" in tillhouse("transform", warehouse, status=1)
    assert "succeeded" in tillhouse("extract", export_file, warehouse)
    summary = tillhouse("transform", warehouse, "--batch", 77)
    assert "2 rows staged, 0 of them flagged" in summary and "pct_of_staging" in summary
    summary = tillhouse("load", warehouse)
    assert "fact_sales" in summary and "unknown_rows" in summary
    tillhouse("compact", warehouse)
    assert "outcome" in tillhouse("replay", warehouse)
    assert "0 staged" in tillhouse("resume", warehouse)
    assert "false" not in tillhouse("validate", warehouse)
    assert "vw_net_revenue" in tillhouse("inspect", warehouse)
    assert "export.csv" not in tillhouse("batches", warehouse, "--limit", 1)
    output = tillhouse(
        "sql",
        warehouse,
        "SELECT customer_name, sum(total_amount) FROM vw_net_revenue GROUP BY 1",
    )
    assert "CUST-" in output and "288.00" in output
    assert "only showing top 3" in tillhouse(
        "sql", warehouse, "SELECT * FROM dim_date", "--limit", 3
    )
    tillhouse(
        "sql",
        warehouse,
        "SELECT batch_id FROM fact_sales, dim_date",
        "--output",
        tmp_path / "answer",
    )
    assert pq.read_table(tmp_path / "answer")["batch_id"].to_pylist() == [77] * 2 * 1097

    salt_file.unlink()
    assert "salt is needed" in tillhouse("resume", warehouse, status=1)
    assert "2 rows staged" in tillhouse("--reveal-names", "transform", warehouse)


def test_run_fails_on_rejected_file(tillhouse, tmp_path):
    (tmp_path / "export.csv").touch()
    assert "refused: export.csv" in tillhouse(
        "run", tmp_path, tmp_path / "warehouse", status=1
    )
