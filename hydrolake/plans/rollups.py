"""Rollup queries: period means of stored volume and temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrolake.operators import rollups
from hydrolake.plans.inputs import Inputs

DEFAULT_PROVINCE = "Valdeoro"
DEFAULT_STATION = 7


def station_period_average(spark: SparkSession, base_dir: str, station_id: int = DEFAULT_STATION,
                           step: str = "year") -> DataFrame:
    return rollups.station_period_average(Inputs(spark, base_dir).readings(), station_id, step)


def province_hourly_total(spark: SparkSession, base_dir: str,
                          province: str = DEFAULT_PROVINCE) -> DataFrame:
    src = Inputs(spark, base_dir)
    return rollups.province_hourly_total(src.readings(), src.station_sheet, province)


def province_period_average(spark: SparkSession, base_dir: str, province: str = DEFAULT_PROVINCE,
                            step: str = "year") -> DataFrame:
    src = Inputs(spark, base_dir)
    return rollups.province_period_average(src.readings(), src.station_sheet, province, step)


def basin_period_average(spark: SparkSession, base_dir: str, step: str = "year") -> DataFrame:
    return rollups.basin_period_average(Inputs(spark, base_dir).readings(), step)


def entity_period_rollup(spark: SparkSession, base_dir: str, step: str = "year") -> DataFrame:
    src = Inputs(spark, base_dir)
    return rollups.entity_period_rollup(src.readings(), src.station_sheet, step)


def chosen_entity_rollup(spark: SparkSession, base_dir: str, entity_kind: str = "province",
                         entity: str | int | None = DEFAULT_PROVINCE, measure: str = "temperature",
                         kind: str | None = None, step: str = "month") -> DataFrame:
    src = Inputs(spark, base_dir)
    return rollups.chosen_entity_rollup(src.readings(), src.station_sheet, entity_kind, entity, measure, kind, step)


def year_over_year_storage(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    return rollups.year_over_year_storage(src.readings(), src.station_sheet)
