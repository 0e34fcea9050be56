"""Scoring requests as they arrive, against the features available then.

The model is loaded once, before the stream starts. Daily means and KPI
rows are read as tables and joined to each micro-batch of requests; the
output goes to a file sink whose commit log makes every request appear
exactly once, even after a restart.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from fleetwatch.operators.scoring import score_requests_against
from fleetwatch.streaming.sinks import run_until_done


def start_request_scoring(
    model: PipelineModel,
    requests_stream: DataFrame,
    daily: DataFrame,
    kpis: DataFrame,
    output_path: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    scored = score_requests_against(model, requests_stream, daily, kpis)
    writer = scored.writeStream.outputMode("append").format("parquet").option("path", output_path)
    return run_until_done(writer, checkpoint, trigger)
