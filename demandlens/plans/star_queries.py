"""Named queries over the forecasting stage tables: key checks, fact and side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.operators import marts as M
from demandlens.operators.checks import star_schema_checks
from demandlens.operators.forecast import forecast_errors as _errors
from demandlens.operators.forecast import production_forecast as _production
from demandlens.plans.publish import publish_star_schema as _publish
from demandlens.plans.publish import read_version
from demandlens.session import run_folder
from demandlens.sources.raw import table_path
from demandlens.sources.stage import read_anomaly_stage, read_forecast_stage


def _stages(spark, base):
    return (read_forecast_stage(spark, table_path(base, "forecast_stage")),
            read_anomaly_stage(spark, table_path(base, "anomaly_stage")))


def validate_stage_keys(spark: SparkSession, base: str) -> DataFrame:
    """Per stage table: rows, null keys, duplicate keys, usable."""
    f, a = _stages(spark, base)
    return M.stage_key_report({"forecast_stage": f, "anomaly_stage": a})


def key_set_diff(spark: SparkSession, base: str) -> DataFrame:
    """(date, category) keys found in only one stage table."""
    f, a = _stages(spark, base)
    return M.key_set_diff(f, a)


def join_forecast_anomaly(spark: SparkSession, base: str) -> DataFrame:
    """Stage rows joined one-to-one on (date, category), after the key checks."""
    f, a = _stages(spark, base)
    M.require_valid_stages(f, a)
    return M.join_forecast_anomaly(f, a)


def production_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal naive baseline and the production choice per stage row."""
    f, _ = _stages(spark, base)
    return _production(M.with_seasonal_naive(f)).select(
        "date", "category", "seasonal_naive_forecast", "production_forecast",
        "production_model")


def forecast_errors(spark: SparkSession, base: str) -> DataFrame:
    """Signed errors of each forecaster and the trend model's percentage error."""
    f, _ = _stages(spark, base)
    return _errors(_production(M.with_seasonal_naive(f))).select(
        "date", "category", "forecast_error_online", "forecast_error_prophet",
        "forecast_error_seasonal_naive", "forecast_error_production",
        "forecast_error_pct_prophet")


def _fact(spark, base) -> DataFrame:
    f, a = _stages(spark, base)
    M.require_valid_stages(f, a)
    return M.build_fact(f, a)


def build_star_schema(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publish the fact table and its three side tables as one version; returns the fact as written.

    Stages with null, repeated or unequal keys fail the job. What ``health_check``
    finds beyond that, such as negative revenue from refunds, doesn't.
    """
    root = root or run_folder(spark, "star_schema")
    _publish(spark, {"fact_forecast_anomaly": _fact(spark, base)}, root, check=False)
    return read_version(spark, root)["fact_forecast_anomaly"]


def model_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Count, MAE, RMSE and WAPE of each forecaster, overall and per category."""
    return M.model_scorecard(_fact(spark, base))


def category_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Units, revenue, daily average, anomaly days and rate, and mean errors per category."""
    return M.category_kpis(_fact(spark, base))


def date_dimension(spark: SparkSession, base: str) -> DataFrame:
    """One row per day over the fact's date range, with calendar attributes."""
    return M.date_dimension(_fact(spark, base))


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row health metrics of the fact table."""
    return M.run_summary(_fact(spark, base))


def health_check(spark: SparkSession, base: str) -> DataFrame:
    """The nine publication checks over the star schema built from the stages."""
    f, a = _stages(spark, base)
    return star_schema_checks(M.build_star_schema(f, a))


def publish_star_schema(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Build, write as a new version, check, and make current only if all checks pass."""
    tables = {"fact_forecast_anomaly": _fact(spark, base)}
    return _publish(spark, tables, root or run_folder(spark, "star_schema"))
