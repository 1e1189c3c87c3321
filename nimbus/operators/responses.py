"""Poll answers: failures, the publish decision and the quarantine reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.json_doc import is_json_value, passes_shape_gate

RESPONSE_ID = "response_id"
# The fetch variables, comma-joined in this order, and the request timeout.
REQUEST_VARIABLES = "temperature_2m,relative_humidity_2m,wind_speed_10m,weather_code"
REQUEST_TIMEOUT_SECONDS = 10


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response id; logged copies of one response are identical."""
    return responses.dropDuplicates([RESPONSE_ID])


def fetch_errors(responses: DataFrame) -> DataFrame:
    """Failed fetches: no answer, an error status, or a success status whose
    body is not JSON. A valid but unusable document is not a fetch error."""
    r = distinct_responses(responses)
    status = F.col("status")
    kind = (F.when(status.isNull(), F.lit("transport"))
            .when(~status.between(200, 299), F.lit("http"))
            .when(~is_json_value(F.col("body")), F.lit("json")))
    return (r.select("response_id", "location_id", "requested_at", "status", kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


def publish_decision(responses: DataFrame) -> DataFrame:
    """Distinct responses with the first rejection reason, null when accepted.

    Reasons in order: no answer, a status other than 200, a body that is not
    JSON, and a JSON document that fails the shape gate.
    """
    r = distinct_responses(responses)
    status = F.col("status")
    reason = (F.when(status.isNull(), F.lit("no_answer"))
              .when(status != 200, F.lit("http_status"))
              .when(~is_json_value(F.col("body")), F.lit("not_json"))
              .when(~passes_shape_gate(F.col("body")), F.lit("bad_shape")))
    return r.withColumn("reason", reason)


def accepted_documents(decided: DataFrame) -> DataFrame:
    """Accepted responses with the document text to publish."""
    return (decided.where(F.col("reason").isNull())
            .select("response_id", "location_id", "requested_at", F.col("body").alias("value")))


def rejected_responses(decided: DataFrame) -> DataFrame:
    """Rejected responses with their reason, for the quarantine table."""
    return (decided.where(F.col("reason").isNotNull())
            .select("response_id", "location_id", "requested_at", "status", "body", "reason"))


def fetch_requests(locations: DataFrame, zone: str) -> DataFrame:
    """One request per active location: point, variables, zone and timeout.

    Coordinates are the registry's, unrounded; locations sharing coordinates
    still get a request each.
    """
    return locations.where(F.col("active")).select(
        "location_id", "latitude", "longitude",
        F.lit(REQUEST_VARIABLES).alias("variables"),
        F.lit(zone).alias("timezone"),
        F.lit(REQUEST_TIMEOUT_SECONDS).cast("int").alias("timeout_seconds"),
    )


# DuckDB statements stating the poll-answer results over api_responses and
# locations (distinct responses; JSON validity as DuckDB's json_valid).
_DISTINCT_RESPONSES_SQL = "SELECT DISTINCT ON (response_id) * FROM api_responses"
_GATE_SQL = (
    "coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' "
    "AND len(json_keys(body, '$.current')) > 0 "
    "AND list_has_all(json_keys(body, '$.current'), "
    "['temperature_2m', 'relative_humidity_2m', 'wind_speed_10m', 'weather_code']), false)")
_REASON_SQL = (
    "CASE WHEN status IS NULL THEN 'no_answer' WHEN status <> 200 THEN 'http_status' "
    "WHEN body IS NULL OR NOT coalesce(json_valid(body), false) THEN 'not_json' "
    f"WHEN NOT {_GATE_SQL} THEN 'bad_shape' END")

FETCH_REQUESTS_SQL = f"""
SELECT location_id, latitude, longitude, '{REQUEST_VARIABLES}' AS variables,
       'Africa/Tunis' AS timezone, CAST({REQUEST_TIMEOUT_SECONDS} AS INTEGER) AS timeout_seconds
FROM locations WHERE active
"""

FETCH_ERRORS_SQL = f"""
SELECT response_id, location_id, requested_at, status,
       CASE WHEN status IS NULL THEN 'transport' WHEN status NOT BETWEEN 200 AND 299 THEN 'http'
            ELSE 'json' END AS kind
FROM ({_DISTINCT_RESPONSES_SQL})
WHERE status IS NULL OR status NOT BETWEEN 200 AND 299 OR body IS NULL OR NOT coalesce(json_valid(body), false)
"""

REJECTED_RESPONSES_SQL = f"""
SELECT response_id, location_id, requested_at, status, body, {_REASON_SQL} AS reason
FROM ({_DISTINCT_RESPONSES_SQL}) WHERE {_REASON_SQL} IS NOT NULL
"""

POLL_AND_PUBLISH_SQL = f"""
SELECT response_id, location_id, requested_at, body AS value
FROM ({_DISTINCT_RESPONSES_SQL}) WHERE {_REASON_SQL} IS NULL
"""
