"""Named batch jobs, for the command line: each reads the tables under a root folder."""

from __future__ import annotations

from .plans import area_index, climate, history, homogenized, ingest, kernel, models, monthly_record, neighbours, precipitation, quality, regression, stations, temperature

JOBS = {
    "yearly_max_temperature": climate.run_yearly_max_temperature,
    "yearly_min_temperature": climate.run_yearly_min_temperature,
    "yearly_extreme_station": climate.run_yearly_extreme_station,
    "monthly_warm_readings": climate.run_monthly_warm_readings,
    "monthly_warm_stations": climate.run_monthly_warm_stations,
    "approx_monthly_warm_stations": climate.run_approx_monthly_warm_stations,
    "top20_warm_months": climate.run_top20_warm_months,
    "monthly_station_temperature": climate.run_monthly_station_temperature,
    "monthly_station_temperature_observed": climate.run_monthly_station_temperature_observed,
    "warm_wet_stations": climate.run_warm_wet_stations,
    "regional_monthly_precipitation": climate.run_regional_monthly_precipitation,
    "daily_temperature_extremes": temperature.run_daily_temperature_extremes,
    "frost_days_yearly": temperature.run_frost_days_yearly,
    "growing_degree_days": temperature.run_growing_degree_days,
    "hourly_temperature_profile": temperature.run_hourly_temperature_profile,
    "station_yearly_extremes": temperature.run_station_yearly_extremes,
    "station_monthly_climatology": temperature.run_station_monthly_climatology,
    "monthly_temperature_anomaly": temperature.run_monthly_temperature_anomaly,
    "seasonal_means": temperature.run_seasonal_means,
    "county_monthly_temperature": temperature.run_county_monthly_temperature,
    "approx_temperature_median": temperature.run_approx_temperature_median,
    "heat_wave_spells": temperature.run_heat_wave_spells,
    "cold_spells": temperature.run_cold_spells,
    "station_record_highs": temperature.run_station_record_highs,
    "temperature_outliers": temperature.run_temperature_outliers,
    "temperature_spikes": temperature.run_temperature_spikes,
    "annual_temperature_trend": temperature.run_annual_temperature_trend,
    "seasonal_cycle_fit": temperature.run_seasonal_cycle_fit,
    "daily_precipitation_totals": precipitation.run_daily_precipitation_totals,
    "station_monthly_precipitation": precipitation.run_station_monthly_precipitation,
    "yearly_precipitation_totals": precipitation.run_yearly_precipitation_totals,
    "precipitation_return_levels": precipitation.run_precipitation_return_levels,
    "monthly_wet_days": precipitation.run_monthly_wet_days,
    "rolling_precipitation_7day": precipitation.run_rolling_precipitation_7day,
    "dry_spells": precipitation.run_dry_spells,
    "regional_daily_precipitation": precipitation.run_regional_daily_precipitation,
    "approx_daily_precipitation_percentiles": precipitation.run_approx_daily_precipitation_percentiles,
    "precipitation_occurrence_markov": precipitation.run_precipitation_occurrence_markov,
    "reading_conflicts": quality.run_reading_conflicts,
    "late_arrival_report": quality.run_late_arrival_report,
    "quality_flag_summary": quality.run_quality_flag_summary,
    "station_coverage": quality.run_station_coverage,
    "station_reporting_gaps": quality.run_station_reporting_gaps,
    "kernel_forecast_sum": kernel.run_kernel_forecast_sum,
    "kernel_forecast_product": kernel.run_kernel_forecast_product,
    "kernel_forecast_corrected": kernel.run_kernel_forecast_corrected,
    "kernel_forecast_requests": kernel.run_kernel_forecast_requests,
    "station_distances": stations.run_station_distances,
    "stations_within_radius": stations.run_stations_within_radius,
    "nearest_stations": stations.run_nearest_stations,
    "station_pair_correlation": stations.run_station_pair_correlation,
    "idw_monthly_grid": stations.run_idw_monthly_grid,
    "readings_at_station_position": history.run_readings_at_station_position,
    "station_homogeneity_test": neighbours.run_station_homogeneity_test,
    "neighbor_consistency_check": neighbours.run_neighbor_consistency_check,
    "monthly_mean_revisions": monthly_record.run_monthly_mean_revisions,
    "area_temperature_index": area_index.run_area_temperature_index,
    "homogenized_monthly_temperature": homogenized.run_homogenized_monthly_temperature,
    "temperature_regression_model": regression.run_temperature_regression_model,
    "forecast_backtest": models.run_forecast_backtest,
    "bandwidth_cv_search": models.run_bandwidth_cv_search,
    "station_kmeans_clusters": models.run_station_kmeans_clusters,
    "gap_fill_daily_means": models.run_gap_fill_daily_means,
}

# Jobs whose product is a written folder or table; run with an output path.
WRITERS = {
    "climate_report": "write the seven climate analyses as ;-separated folders",
    "yearly_extreme_station_text": "write the yearly maxima and minima with their stations as two ;-separated folders",
    "kernel_forecast_text": "write the sum- and product-kernel predictions as two ;-separated folders in hour order",
    "export_temperature_text": "write the temperature readings as a ;-separated folder",
    "dedupe_temperature_readings": "write the distinct temperature rows as a Parquet table",
    "merge_station_updates": "write the current station dimension as a Parquet table",
    "monthly_climate_dataset": "publish the monthly record of every station as the next version of a Parquet table",
    "ingest_temperature_lines": "write typed temperature rows and their quarantine",
    "ingest_precipitation_lines": "write typed precipitation rows and their quarantine",
    "ingest_station_lines": "write typed station rows and their quarantine",
    "ingest_county_station_lines": "write typed county station rows and their quarantine",
    "quarantine_bad_lines": "write every rejected line with a reason",
}


def run_writer(spark, name: str, root: str, out: str, report: dict | None = None, forecast: dict | None = None):
    """Run a writing job with its output at ``out``; returns the written result.

    ``report`` and ``forecast`` are keyword arguments for ``climate_report``
    and ``kernel.forecast``.
    """
    from .sources import tables as T

    if name == "climate_report":
        return climate.climate_report(T.temperature(spark, root), T.precipitation(spark, root), T.county_stations(spark, root), out, **(report or {}))
    if name == "yearly_extreme_station_text":
        return climate.write_yearly_extremes(climate.yearly_extreme_station(T.temperature(spark, root)), out)
    if name == "kernel_forecast_text":
        f = kernel.forecast(T.temperature(spark, root), T.stations(spark, root), **(forecast or {}))
        return (
            kernel.write_predictions(f, f"{out}/sum", "prediction_sum"),
            kernel.write_predictions(f, f"{out}/product", "prediction_product"),
        )
    if name == "export_temperature_text":
        return quality.export_text(T.temperature(spark, root), out)
    if name == "dedupe_temperature_readings":
        return quality.write_table(quality.dedupe(T.temperature(spark, root)), out)
    if name == "merge_station_updates":
        return quality.write_table(stations.merge_station_updates(T.stations(spark, root), T.station_updates(spark, root)), out)
    if name == "monthly_climate_dataset":
        return monthly_record.run_monthly_climate_dataset(spark, root, out)
    if name.startswith("ingest_"):
        feed = {"ingest_temperature_lines": "temperature", "ingest_precipitation_lines": "precipitation",
                "ingest_station_lines": "stations", "ingest_county_station_lines": "county_stations"}[name]
        return ingest.ingest_to_table(T.reading_lines(spark, root), feed, out)
    if name == "quarantine_bad_lines":
        return quality.write_table(ingest.quarantine_all(T.reading_lines(spark, root)), out)
    raise KeyError(name)
