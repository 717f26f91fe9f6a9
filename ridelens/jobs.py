"""Job entry points: each reads the tables of a data folder and returns one result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
booking tables as ``<name>.parquet``. The result is a lazy DataFrame; write it
or collect it as the caller needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import profile
from ridelens.plans import (
    approximate,
    changes,
    churn,
    current,
    customers,
    daily,
    hourly,
    locations,
    models,
    quality,
    report,
    single_operators,
    star_schema,
    vehicles,
)
from ridelens.plans.rides import prepare, write_prepared_rides
from ridelens.session import fresh_dir, stored
from ridelens.sources import exports
from ridelens.sources.tables import booking_changes, booking_csv_lines, ride_bookings


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(ride_bookings(spark, data_dir))


# Load and prepare


def prepare_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared rides table (key, parsed and derived columns) and return it."""
    path = fresh_dir(spark, "prepared-rides")
    write_prepared_rides(ride_bookings(spark, data_dir), path)
    return spark.read.parquet(path)


# Profiles of the raw table


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column and their share of all rows, highest share first."""
    return profile.missing_profile(ride_bookings(spark, data_dir))


def repeated_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per column and the share of non-missing values that repeat one."""
    return profile.repeated_profile(ride_bookings(spark, data_dir))


def approx_repeated_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated-values profile with estimated distinct counts, for very wide or large tables."""
    return profile.approx_repeated_profile(ride_bookings(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows and rows that repeat an earlier identical row (a set of n adds n - 1)."""
    return profile.duplicate_summary(ride_bookings(spark, data_dir))


# Hour of day


def rides_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings of any status per hour, sorted by hour."""
    return hourly.rides_per_hour(_rides(spark, data_dir))


def avg_value_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean booking value per hour; NULL for an hour without a value."""
    return hourly.avg_value_per_hour(_rides(spark, data_dir))


def rides_by_hour_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per hour and vehicle type, observed pairs only."""
    return hourly.rides_by_hour_vehicle(_rides(spark, data_dir))


def avg_ctat_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of the average customer time to arrival per hour."""
    return hourly.avg_ctat_per_hour(_rides(spark, data_dir))


def ctat_box_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the average customer time to arrival per hour."""
    return hourly.ctat_box_by_hour(_rides(spark, data_dir))


def hourly_value_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the booking value per hour."""
    return hourly.hourly_value_box(_rides(spark, data_dir))


def top_pickups_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand for the k busiest pickup locations overall, as a dense matrix."""
    return hourly.top_pickups_by_hour(_rides(spark, data_dir))


def top_drops_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand for the k busiest drop locations overall, as a dense matrix."""
    return hourly.top_drops_by_hour(_rides(spark, data_dir))


def rides_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per weekday and hour, Monday first, observed pairs only."""
    return hourly.rides_by_weekday_hour(_rides(spark, data_dir))


def rides_by_hour_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per hour and exact status label, observed pairs only."""
    return hourly.rides_by_hour_status(_rides(spark, data_dir))


def hour_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per hour and status as a dense matrix with zero cells."""
    return hourly.hour_status_matrix(_rides(spark, data_dir))


def cancel_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bookings per hour whose status is anything but ``Completed`` (NULL included)."""
    return hourly.cancel_rate_by_hour(_rides(spark, data_dir))


def cancel_rate_by_vehicle_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and share not completed per vehicle type and hour."""
    return hourly.cancel_rate_by_vehicle_hour(_rides(spark, data_dir))


def vehicle_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-type mix of each hour; each hour sums to 100, with 0 for absent types."""
    return hourly.vehicle_share_by_hour(_rides(spark, data_dir))


# Vehicle types, statuses, payment and ratings


def status_share_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status mix of each vehicle type; each vehicle's column sums to 100."""
    return vehicles.status_share_by_vehicle(_rides(spark, data_dir))


def distance_violin_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density and quartiles of ride distance per vehicle type."""
    return vehicles.distance_violin_by_vehicle(_rides(spark, data_dir))


def ctat_box_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the average customer time to arrival per vehicle type."""
    return vehicles.ctat_box_by_vehicle(_rides(spark, data_dir))


def value_box_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of booking value per vehicle type."""
    return vehicles.value_box_by_vehicle(_rides(spark, data_dir))


def value_box_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of booking value per exact status label."""
    return vehicles.value_box_by_status(_rides(spark, data_dir))


def distance_box_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of ride distance per exact status label."""
    return vehicles.distance_box_by_status(_rides(spark, data_dir))


def incomplete_reason_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason mix per vehicle type among bookings not completed that give a reason."""
    return vehicles.incomplete_reason_share(_rides(spark, data_dir))


def incomplete_rate_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bookings per vehicle type without and with the incomplete-ride flag."""
    return vehicles.incomplete_rate_by_vehicle(_rides(spark, data_dir))


def value_histogram_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of booking value per vehicle type in fixed-width bins; values from ``top`` up share one bin."""
    return vehicles.value_histogram_by_vehicle(_rides(spark, data_dir))


def rating_correlation_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of customer and driver rating per vehicle type."""
    return vehicles.rating_correlation_by_vehicle(_rides(spark, data_dir))


def reason_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons of bookings not completed per hour, as a dense matrix with shares."""
    return hourly.reason_by_hour(_rides(spark, data_dir))


def customer_rating_by_driver_rating_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each customer rating within each driver rating."""
    return vehicles.customer_rating_by_driver_rating_share(_rides(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation between every two numeric measures of a booking."""
    return vehicles.measure_correlations(_rides(spark, data_dir))


def ride_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures for every combination of hour, weekday, vehicle type and pickup location."""
    return vehicles.ride_kpi_cube(_rides(spark, data_dir))


def active_customers_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active in the last day, week and four weeks, for every calendar day."""
    return customers.active_customers_rolling(_rides(spark, data_dir))


def rebooking_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed bookings per hour that the customer replaces within an hour."""
    return customers.rebooking_after_cancellation(_rides(spark, data_dir))


def customer_route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of pickup places that many customers book one after another."""
    return customers.customer_route_patterns(_rides(spark, data_dir))


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense cross-table of customer rating against driver rating."""
    return vehicles.rating_matrix(_rides(spark, data_dir))


def value_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking value summary (n, mean, quartiles) per payment method."""
    return vehicles.value_by_payment_method(_rides(spark, data_dir))


def measure_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table box fences and outlier counts for each numeric measure."""
    return vehicles.measure_outlier_summary(_rides(spark, data_dir))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose value or arrival time lies beyond its vehicle type's box-plot fences."""
    return vehicles.outlier_rows(_rides(spark, data_dir))


# Locations


def cancel_rate_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and share not completed for every pickup location."""
    return locations.cancel_rate_by_pickup(_rides(spark, data_dir))


def pickup_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status mix of each of the k busiest pickup locations; each location sums to 100."""
    return locations.pickup_status_share(_rides(spark, data_dir))


def value_stats_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking value summary (n, mean, quartiles) for each of the k busiest pickup locations."""
    return locations.value_stats_by_pickup(_rides(spark, data_dir))


def ctat_stats_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-arrival-time summary for each of the k busiest pickup locations."""
    return locations.ctat_stats_by_pickup(_rides(spark, data_dir))


def peak_hour_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pickup location, its busiest hour (ties to the smallest hour)."""
    return locations.peak_hour_by_pickup(_rides(spark, data_dir))


def route_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k most frequent pickup-to-drop routes with mean value and distance."""
    return locations.route_top_pairs(_rides(spark, data_dir))


def pickup_drop_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, value and cancellation share of every pickup-to-drop route."""
    return locations.pickup_drop_flows(_rides(spark, data_dir))


# Customers


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k customers with the most bookings of any status, ties by customer_id."""
    return customers.top_customers(ride_bookings(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per customer: bookings, completions, cancel share, value and active period."""
    return customers.customer_summary(_rides(spark, data_dir))


def customer_ride_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a customer's consecutive distinct booking dates: count, mean, median, max."""
    return customers.customer_ride_gaps(_rides(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts by first booking month and the share still booking k months later."""
    return customers.customer_cohort_retention(_rides(spark, data_dir))


def customer_value_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by the total value of their completed bookings, ranks up to k with ties."""
    return customers.customer_value_rank(_rides(spark, data_dir))


# Daily and monthly


def daily_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand, completions, cancellation share and booked value per booking date."""
    return daily.daily_rides(_rides(spark, data_dir))


def daily_rides_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bookings on a gap-free calendar with a trailing average over ``days`` days."""
    return daily.daily_rides_moving_avg(_rides(spark, data_dir))


def daily_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose demand departs from the previous ``baseline_days`` days by more than ``threshold`` sigmas."""
    return daily.daily_demand_anomalies(_rides(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand, completion, value, arrival time, distance and active customers."""
    return daily.monthly_kpis(_rides(spark, data_dir))


def weekday_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status mix of each weekday; each weekday sums to 100, Monday is day 1."""
    return daily.weekday_status_share(_rides(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the booking time rows land, as counts and shares per lag bucket."""
    return daily.late_arrival_profile(_rides(spark, data_dir))


# Validation


def column_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every exact value of each label column; NULLs give no row."""
    return quality.column_value_counts(ride_bookings(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored label spellings that share a canonical form with another spelling of the same column."""
    return quality.label_variants(ride_bookings(spark, data_dir))


def null_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per set of missing columns (NULL, or NaN in doubles), names in table order."""
    return quality.null_pattern_counts(ride_bookings(spark, data_dir))


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct texts that fail to parse as dates, times or distances, with their frequency."""
    return quality.unparseable_values(ride_bookings(spark, data_dir))


def validate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each data rule, all rules always listed, with the table's row count."""
    return quality.validate_bookings(ride_bookings(spark, data_dir))


def quarantine_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and the quarantined bookings; return the latter's booking_id, loaded_at and reasons."""
    base = fresh_dir(spark, "quarantine")
    quality.write_quarantine_split(ride_bookings(spark, data_dir), f"{base}/clean", f"{base}/quarantined")
    return spark.read.parquet(f"{base}/quarantined").select("booking_id", "loaded_at", "reasons")


# Current bookings and the change feed


def dedupe_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per booking_id, the version with the greatest ``loaded_at``, and return the table."""
    path = fresh_dir(spark, "deduplicated-bookings")
    changes.write_deduplicated_bookings(ride_bookings(spark, data_dir), path)
    return spark.read.parquet(path)


def apply_booking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current bookings and, beside them, the changes to unknown bookings; return the former."""
    base = fresh_dir(spark, "current-bookings")
    changes.write_current_bookings(
        ride_bookings(spark, data_dir), booking_changes(spark, data_dir), f"{base}/bookings", f"{base}/orphan-changes"
    )
    return spark.read.parquet(f"{base}/bookings")


def label_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels so alike that one may be a typo of the other."""
    return quality.label_typos(ride_bookings(spark, data_dir))


def place_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places by how much traffic keeps flowing into them along all routes."""
    return locations.place_importance(_rides(spark, data_dir))


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's chance of not booking in the four weeks after the data ends."""
    return churn.customer_churn_model(_rides(spark, data_dir))[0]


def value_quantiles_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily summaries of booking value; return percentiles for every run of months from them alone."""
    return approximate.value_quantiles_by_months(stored(approximate.daily_value_summaries(_rides(spark, data_dir)), "daily-values"))


def build_current_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current bookings from landed rows, export files and changes, with all side reports; return them."""
    path = current.write_current_table(
        ride_bookings(spark, data_dir), booking_changes(spark, data_dir), booking_csv_lines(spark, data_dir), fresh_dir(spark, "current-table")
    )
    return spark.read.parquet(path)


def booking_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every past state of each booking with its period of validity, and return the table."""
    start = stored(current.starting_bookings(ride_bookings(spark, data_dir), exports.load_csv_exports(booking_csv_lines(spark, data_dir))), "starting-bookings")
    return stored(current.booking_versions(start, booking_changes(spark, data_dir)), "booking-versions")


def build_ride_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bookings as facts with dimension tables whose keys never change; return the facts."""
    return spark.read.parquet(star_schema.write_star_schema(ride_bookings(spark, data_dir), fresh_dir(spark, "star-schema")))


def booking_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed volumes per operation: rows, distinct changes, re-deliveries, orphans and bookings touched."""
    return changes.booking_change_audit(booking_changes(spark, data_dir), ride_bookings(spark, data_dir))


# Raw export files


def _loaded_exports(spark: SparkSession, data_dir: str) -> str:
    base = fresh_dir(spark, "csv-exports")
    exports.write_csv_exports(booking_csv_lines(spark, data_dir), f"{base}/bookings", f"{base}/quarantined")
    return base


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed bookings of all export lines and the quarantined lines; return the bookings."""
    return spark.read.parquet(f"{_loaded_exports(spark, data_dir)}/bookings")


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the same two tables; return the lines that cannot become a booking row, with the reason."""
    return spark.read.parquet(f"{_loaded_exports(spark, data_dir)}/quarantined")


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export column's type inferred from all its values, as a header CSV reader does."""
    return exports.infer_csv_column_types(booking_csv_lines(spark, data_dir))


def csv_missing_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each export column spells its missing values: fields per (column, spelling)."""
    return exports.csv_missing_spellings(booking_csv_lines(spark, data_dir))


# Approximate variants


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per booking date (within a few percent)."""
    return approximate.approx_distinct_customers_daily(_rides(spark, data_dir))


def approx_value_quantiles_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate booking-value percentiles per vehicle type in one bounded-memory pass."""
    return approximate.approx_value_quantiles_by_vehicle(_rides(spark, data_dir))


def approx_value_box_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of booking value per vehicle type from approximate quartiles."""
    return approximate.approx_value_box_by_vehicle(_rides(spark, data_dir))


def approx_top_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup locations holding at least about ``support`` of the bookings, with their counts."""
    return approximate.approx_top_pickups(ride_bookings(spark, data_dir))


# Reports written in one run


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three data-quality reports to a fresh shared folder and return them as one table."""
    paths = report.write_data_quality_report(ride_bookings(spark, data_dir), fresh_dir(spark, "data-quality-report"))
    return report.read_data_quality_report(spark, paths)


def ride_analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every ride analysis to a fresh shared folder and return the index of written tables."""
    return report.write_ride_report(ride_bookings(spark, data_dir), fresh_dir(spark, "ride-report"))


# Single operators over the booking table


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working columns of the ride table, derived and renamed in one projection."""
    return single_operators.project_columns(ride_bookings(spark, data_dir))


def filter_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking rows whose status is not exactly ``Completed``, NULL status included."""
    return single_operators.filter_not_equal(ride_bookings(spark, data_dir))


def flag_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for every booking whose status is not exactly ``Completed`` (NULL included), else 0."""
    return single_operators.flag_not_equal_status(ride_bookings(spark, data_dir))


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides with both a vehicle type and a readable distance."""
    return single_operators.drop_nulls(ride_bookings(spark, data_dir))


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incomplete-ride flag with missing values read as 0."""
    return single_operators.fill_nulls(ride_bookings(spark, data_dir))


def keep_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings from the k busiest pickup locations."""
    return single_operators.keep_top_values(ride_bookings(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of booking rows."""
    return single_operators.row_count(ride_bookings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, and NaN in doubles) per column of the booking table."""
    return single_operators.null_counts(ride_bookings(spark, data_dir))


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing values per column."""
    return single_operators.non_null_counts(ride_bookings(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact non-missing and distinct counts per column of the booking table."""
    return single_operators.distinct_counts(ride_bookings(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking rows beyond the first copy of each identical row."""
    return single_operators.duplicate_row_count(ride_bookings(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per pickup location."""
    return single_operators.value_counts(ride_bookings(spark, data_dir))


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per weekday and vehicle type, observed pairs only."""
    return single_operators.group_size(ride_bookings(spark, data_dir))


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival time per vehicle type."""
    return single_operators.group_mean(ride_bookings(spark, data_dir))


def group_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bookings not completed per vehicle type."""
    return single_operators.group_rate(ride_bookings(spark, data_dir))


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense counts of vehicle type against payment method."""
    return single_operators.crosstab(ride_bookings(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of booking value per payment method."""
    return single_operators.box_stats(ride_bookings(spark, data_dir))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose ride distance lies beyond its vehicle type's fences."""
    return single_operators.box_outliers(ride_bookings(spark, data_dir))


def group_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of the arrival time per vehicle type on a 100-point grid."""
    return single_operators.group_density(ride_bookings(spark, data_dir))


def group_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of ride distance per vehicle type."""
    return single_operators.group_quartiles(ride_bookings(spark, data_dir))


def crosstab_column_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-by-status counts as a share of each status column."""
    return single_operators.crosstab_column_pct(ride_bookings(spark, data_dir))


def crosstab_row_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-by-payment counts as a share of each vehicle row."""
    return single_operators.crosstab_row_pct(ride_bookings(spark, data_dir))


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup locations by bookings, most first, ties by name, with their position."""
    return single_operators.sort_by_measure(ride_bookings(spark, data_dir))


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per hour in hour order, with their position."""
    return single_operators.sort_by_key(ride_bookings(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k busiest drop locations."""
    return single_operators.top_values(ride_bookings(spark, data_dir))


def ordered_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday names that occur with their position in the Monday-first order."""
    return single_operators.ordered_category(ride_bookings(spark, data_dir))


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time of day of every booking: hour, minute and second, NULL when unreadable."""
    return single_operators.parse_time(ride_bookings(spark, data_dir))


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of every booking's time text, NULL when the text is not a valid time."""
    return single_operators.hour_of_day(ride_bookings(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar date of every booking's date text, NULL unless a real date."""
    return single_operators.parse_date(ride_bookings(spark, data_dir))


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday name of every booking date."""
    return single_operators.day_name(ride_bookings(spark, data_dir))


def to_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride distance of every booking's distance text, NULL unless a decimal number."""
    return single_operators.to_numeric(ride_bookings(spark, data_dir))


def percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all bookings per status label, rounded half to even to two decimals."""
    return single_operators.percent(ride_bookings(spark, data_dir))


# Models


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into ``k`` behaviour segments by k-means on standardised profiles."""
    return models.customer_segments(_rides(spark, data_dir))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic model of "not completed" and score every booking."""
    scored, _ = models.cancellation_risk_model(_rides(spark, data_dir))
    return scored


def booking_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model of booking value and score every booking."""
    scored, _, _ = models.booking_value_model(_rides(spark, data_dir))
    return scored


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bookings per vehicle type forecast for the ``horizon`` days after the data ends."""
    return models.daily_demand_forecast(_rides(spark, data_dir))
