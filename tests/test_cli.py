import inspect

import pytest
from pyspark.errors import AnalysisException

from cartsignal import cli, schemas
from cartsignal.operators.canary import ERRORS_METRIC
from cartsignal.sources.tables import read_table
from tests.support import (
    START_TIME,
    append_parquet_file,
    make_raw_event,
    make_raw_record,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_required_parameter_has_cli_option(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    usage = capsys.readouterr().out
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        assert (
            parameter.default is not parameter.empty
            or f"--{name.replace('_', '-')}" in usage
        )


def test_failed_check_returns_dedicated_exit_code_and_errors_propagate(spark, work):
    metrics_path = append_parquet_file(
        f"{work}/metrics",
        schemas.ENDPOINT_METRICS_SCHEMA,
        [("web", "challenger", ERRORS_METRIC, START_TIME, 1.0)],
    )
    command = ["check-canary", "--end", "2025-03-01T00:10"]
    assert cli.main([*command, "--metrics", metrics_path]) == cli.CHECK_FAILED
    assert (
        cli.main(
            [
                *command,
                "--metrics",
                metrics_path,
                "--bake-minutes",
                "5",
                "--endpoints",
                "web",
            ]
        )
        == 0
    )
    with pytest.raises(AnalysisException):
        cli.main([*command, "--metrics", f"{work}/nowhere"])


def test_view_option_parses_name_and_locations(spark, work):
    history_path = append_parquet_file(
        f"{work}/history",
        schemas.SESSION_FEATURE_LOG_SCHEMA,
        [("s", 1, 2, 3, START_TIME, 0)],
    )
    view_spec = f"session,history={history_path},online={work}/online"
    assert (
        cli.main(["materialize-view", "--view", view_spec, "--end", "2025-03-02"]) == 0
    )
    assert collect_sorted_tuples(read_table(spark, f"{work}/online")) == [
        ("s", 1, 2, 3, START_TIME, 0)
    ]
    with pytest.raises(ValueError, match="no online location"):
        cli.main(["load-online-table", "--view", f"session,history={history_path}"])


def test_streaming_job_prints_counts_per_batch(spark, work, capsys):
    source_path = append_parquet_file(
        f"{work}/raw",
        schemas.RAW_RECORDS_SCHEMA,
        [make_raw_record(1, make_raw_event())],
    )
    assert (
        cli.main(
            [
                "ingest-events",
                "--source",
                source_path,
                "--output",
                f"{work}/out",
                "--checkpoint",
                f"{work}/state",
            ]
        )
        == 0
    )
    assert "batch 0, 1 accepted, 0 rejected" in capsys.readouterr().out


def test_trains_registers_and_stages_model(spark, work):
    rows = [
        {
            "example_id": n,
            "subset": "test" if n < 40 else "train",
            "add_to_cart_count": n % 4,
            "target": n % 4 // 2,
        }
        for n in range(200)
    ]
    example_args = [
        "--examples",
        append_parquet_file(f"{work}/examples", schemas.MODEL_EXAMPLES_SCHEMA, rows),
    ]
    run_args = ["--runs", f"{work}/runs", "--run-id", "first"]
    model_args = ["--models", f"{work}/models"]
    assert (
        cli.main(["train-model", *example_args, *run_args, "--n-estimators", "3"]) == 0
    )
    assert (
        cli.main(["register-model", *run_args, *model_args, "--model-name", "shop"])
        == 0
    )
    output_args = ["--verdicts", f"{work}/verdicts", "--output", f"{work}/models"]
    assert cli.main(["accept-and-stage", *model_args, *example_args, *output_args]) == 0
    models_df = read_table(spark, f"{work}/models")
    assert collect_sorted_tuples(
        models_df, "run_id", "version", "stage", "test_auc"
    ) == [("first", 1, "Staging", 1.0)]
