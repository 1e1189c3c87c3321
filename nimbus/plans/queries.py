"""Named queries over a data folder, each ``(spark, folder) -> DataFrame``.

They compose the operators over the folder's tables (see
:class:`nimbus.plans.catalog.Tables`). Queries that stamp rows use
``DEFAULT_AS_OF`` so reruns are reproducible; pass ``as_of`` to choose.
"""

from pyspark.sql import DataFrame, SparkSession

from nimbus.operators import audit, clean, drift, gate, history, latest, merge, reports, responses, rollup, serving
from nimbus.plans.catalog import Tables
from nimbus.schemas import DEFAULT_ZONE

# Stamp given to rows a query writes, unless the caller passes one.
DEFAULT_AS_OF = "2026-05-01 00:00:00+00:00"


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def feed_latest(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Newest valid version of each observation in the feed."""
    return latest.latest_per_key(clean.clean_observations(_t(spark, folder).bronze(), zone))


# --- Bronze and parsing ---------------------------------------------------

def decode_envelope(spark, folder):
    """Feed records in Bronze row shape, one per record."""
    return _t(spark, folder).bronze()


def parse_flatten(spark, folder, zone=DEFAULT_ZONE):
    """Thirteen Silver columns of every feed record, nulls kept."""
    return clean.parse_flatten(_t(spark, folder).bronze(), zone)


def filter_required(spark, folder, zone=DEFAULT_ZONE):
    """Parsed records whose six required values are present."""
    return clean.filter_required(clean.parse_flatten(_t(spark, folder).bronze(), zone))


def filter_humidity_range(spark, folder, zone=DEFAULT_ZONE):
    """Parsed records with humidity in 0..100."""
    return clean.filter_humidity_range(clean.parse_flatten(_t(spark, folder).bronze(), zone))


def filter_wind_lower_bound(spark, folder, zone=DEFAULT_ZONE):
    """Parsed records with wind speed at least zero."""
    return clean.filter_wind_lower_bound(clean.parse_flatten(_t(spark, folder).bronze(), zone))


def clean_observations(spark, folder, zone=DEFAULT_ZONE):
    """Valid observations of the feed, repeats and all versions kept."""
    return clean.clean_observations(_t(spark, folder).bronze(), zone)


def quarantine_summary(spark, folder, zone=DEFAULT_ZONE):
    """Rejected feed records per failed rule and log day."""
    return clean.quarantine_summary(clean.rejected_observations(_t(spark, folder).bronze(), zone))


def shape_gate(spark, folder):
    """Whether each feed record has the shape the publisher requires."""
    return gate.shape_gate(_t(spark, folder).bronze())


def schema_drift(spark, folder):
    """Every field and type that raw documents ever held, first and last seen."""
    return drift.schema_drift(_t(spark, folder).bronze())


def gate_filter_matrix(spark, folder, zone=DEFAULT_ZONE):
    """Record counts by gate outcome and cleaning outcome."""
    return gate.gate_filter_matrix(_t(spark, folder).bronze(), zone)


# --- Versions -------------------------------------------------------------

def latest_per_key(spark, folder, zone=DEFAULT_ZONE):
    """Newest valid version per observation key."""
    return feed_latest(spark, folder, zone)


def superseded_versions(spark, folder, zone=DEFAULT_ZONE):
    """Valid versions that lost to a newer one of the same observation."""
    return latest.superseded_versions(clean.clean_observations(_t(spark, folder).bronze(), zone))


def repeated_feed_keys(spark, folder, zone=DEFAULT_ZONE):
    """Observation keys arriving more than once among valid records."""
    return latest.repeated_keys(clean.clean_observations(_t(spark, folder).bronze(), zone))


def observation_history(spark, folder, zone=DEFAULT_ZONE):
    """Every value an observation ever had, with the period it was in force."""
    return history.observation_history(clean.clean_observations(_t(spark, folder).bronze(), zone))


def late_arrivals(spark, folder, zone=DEFAULT_ZONE):
    """Valid messages per location and log day, with counts of late ones."""
    return audit.late_arrivals(clean.clean_observations(_t(spark, folder).bronze(), zone))


def feed_freshness(spark, folder, zone=DEFAULT_ZONE):
    """Newest observation per location in Silver against the raw layer."""
    t = _t(spark, folder)
    return audit.feed_freshness(t.observations(), clean.clean_observations(t.bronze(), zone))


def approx_distinct_keys(spark, folder, zone=DEFAULT_ZONE):
    """Estimated distinct observation times per location, to size Silver."""
    return audit.approx_distinct_times(clean.clean_observations(_t(spark, folder).bronze(), zone))


# --- Silver upsert previews -----------------------------------------------

def merge_newer_wins(spark, folder, zone=DEFAULT_ZONE):
    """Silver after upserting the feed's newest valid versions."""
    return merge.merge_newer_wins(_t(spark, folder).observations(), feed_latest(spark, folder, zone))


def merge_decisions(spark, folder, zone=DEFAULT_ZONE):
    """Per incoming key: insert, replace or keep."""
    return merge.merge_decisions(_t(spark, folder).observations(), feed_latest(spark, folder, zone))


def insert_if_absent(spark, folder, zone=DEFAULT_ZONE):
    """Newest feed versions whose key Silver lacks."""
    return merge.insert_if_absent(_t(spark, folder).observations(), feed_latest(spark, folder, zone))


def touched_hours(spark, folder, zone=DEFAULT_ZONE):
    """Gold keys whose hour an upsert of the feed changes."""
    return merge.touched_hours(_t(spark, folder).observations(), feed_latest(spark, folder, zone), zone)


# --- Gold -----------------------------------------------------------------

def hourly_rollup(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE):
    """Seven metrics per hour and location over Silver."""
    return rollup.hourly_rollup(_t(spark, folder).observations(), as_of, zone)


def hourly_stats_from_feed(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE):
    """Hourly statistics straight from the raw feed: clean, newest, roll up."""
    return rollup.hourly_rollup(feed_latest(spark, folder, zone), as_of, zone)


def gated_hourly_stats(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE):
    """Hourly statistics over only the records that pass the shape gate."""
    gated = gate.gated_observations(_t(spark, folder).bronze(), zone)
    return rollup.hourly_rollup(latest.latest_per_key(gated), as_of, zone)


def _fresh_rollup(spark, folder, as_of, zone):
    return rollup.hourly_rollup(_t(spark, folder).observations(), as_of, zone)


def merge_changed_only(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE):
    """Gold after a changed-only upsert of a fresh rollup of Silver."""
    return merge.merge_changed_only(_t(spark, folder).gold(), _fresh_rollup(spark, folder, as_of, zone))


def gold_merge_actions(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE):
    """What the changed-only upsert does to every Gold key."""
    return merge.gold_merge_actions(_t(spark, folder).gold(), _fresh_rollup(spark, folder, as_of, zone))


def metric_changes(spark, folder, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE):
    """Names of the metrics a fresh rollup changes, per rewritten Gold key."""
    return merge.metric_changes(_t(spark, folder).gold(), _fresh_rollup(spark, folder, as_of, zone))


def stale_gold_rows(spark, folder, zone=DEFAULT_ZONE):
    """Gold rows no Silver row supports any more."""
    t = _t(spark, folder)
    return audit.stale_gold_rows(t.gold(), t.observations(), zone)


# --- Audits and previews --------------------------------------------------

def layer_counts(spark, folder):
    """Rows in the raw layer and in Silver."""
    t = _t(spark, folder)
    return audit.layer_counts(t.feed(), t.observations())


def duplicate_observation_keys(spark, folder):
    """Silver keys held by more than one row."""
    return audit.duplicate_keys(_t(spark, folder).observations())


def silver_preview(spark, folder):
    """Twenty earliest Silver rows by observation time."""
    return audit.silver_preview(_t(spark, folder).observations())


def gold_preview(spark, folder):
    """Twenty earliest Gold rows by hour."""
    return audit.gold_preview(_t(spark, folder).gold())


# --- Serving --------------------------------------------------------------

def staging_rows(spark, folder, zone=DEFAULT_ZONE):
    """Gold shaped for the staging table, hour as local wall-clock text."""
    return serving.staging_rows(_t(spark, folder).gold(), zone)


def serving_change_set(spark, folder, zone=DEFAULT_ZONE):
    """Gold rows the serving upsert must write."""
    t = _t(spark, folder)
    return serving.serving_change_set(serving.serving_form(t.gold(), zone), t.serving())


def serving_only_rows(spark, folder, zone=DEFAULT_ZONE):
    """Serving rows with no Gold counterpart."""
    t = _t(spark, folder)
    return serving.serving_only_rows(t.serving(), serving.serving_form(t.gold(), zone))


def serving_contract(spark, folder, zone=DEFAULT_ZONE):
    """Gold checked against the serving table's constraints."""
    return audit.serving_contract(_t(spark, folder).gold(), zone)


# --- Polling --------------------------------------------------------------

def fetch_requests(spark, folder, zone=DEFAULT_ZONE):
    """One forecast request per active location."""
    return responses.fetch_requests(_t(spark, folder).locations(), zone)


def fetch_errors(spark, folder):
    """Polls whose fetch failed."""
    return responses.fetch_errors(_t(spark, folder).responses())


# --- Reports --------------------------------------------------------------

def coverage_gaps(spark, folder):
    """Holes in each location's hourly record."""
    return reports.coverage_gaps(_t(spark, folder).gold())


def temperature_anomalies(spark, folder, zone=DEFAULT_ZONE):
    """Every hour's temperature against what is normal there at that time of day."""
    return reports.temperature_anomalies(_t(spark, folder).gold(), zone)


def daily_report(spark, folder, zone=DEFAULT_ZONE):
    """Each day's weather by place name."""
    t = _t(spark, folder)
    return reports.daily_report(t.observations(), t.locations(), t.responses(), zone)


def poll_outages(spark, folder):
    """Each location's runs of failed polls."""
    return reports.poll_outages(_t(spark, folder).responses())


def duplicate_locations(spark, folder):
    """Registered locations that resolve to one point."""
    t = _t(spark, folder)
    return reports.duplicate_locations(t.locations(), t.responses())
