"""Fixed schemas of the landed inputs and of the warehouse tables."""

from pyspark.sql import types as T

# Columns of a message read from the position topic (the broker's own columns).
TOPIC_MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# One landed response of the position API.
POLL_RESPONSE = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The nine fields of a position report payload, with their declared JSON kinds.
REPORT_TEXT_FIELDS = ("icao24", "callsign", "origin_country")
REPORT_DOUBLE_FIELDS = ("longitude", "latitude", "altitude", "velocity", "true_track")
REPORT_INTEGER_FIELDS = ("timestamp",)
REPORT_FIELDS = ("icao24", "callsign", "origin_country", "timestamp",
                 "longitude", "latitude", "altitude", "velocity", "true_track")

REPORT = T.StructType([
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("origin_country", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("altitude", T.DoubleType()),
    T.StructField("velocity", T.DoubleType()),
    T.StructField("true_track", T.DoubleType()),
])

DIM_AIRCRAFTS = T.StructType([
    T.StructField("aircraft_id", T.LongType()),
    T.StructField("transponder_hex", T.StringType()),
    T.StructField("origin_country", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

LIVE_STATUS = T.StructType([
    T.StructField("aircraft_ref_id", T.LongType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("current_lat", T.DoubleType()),
    T.StructField("current_lon", T.DoubleType()),
    T.StructField("altitude_meters", T.DoubleType()),
    T.StructField("velocity_kmh", T.DoubleType()),
    T.StructField("heading_deg", T.DoubleType()),
    T.StructField("last_contact_ts", T.LongType()),
])

WAYPOINT = T.StructType([
    T.StructField("ts", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

FLIGHT_SESSIONS = T.StructType([
    T.StructField("session_uuid", T.StringType()),
    T.StructField("aircraft_ref_id", T.LongType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("route_waypoints", T.ArrayType(WAYPOINT)),
])

DELETE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("aircraft_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

LIVE_COLUMNS = tuple(f.name for f in LIVE_STATUS.fields)
DIM_COLUMNS = tuple(f.name for f in DIM_AIRCRAFTS.fields)
SESSION_COLUMNS = tuple(f.name for f in FLIGHT_SESSIONS.fields)

# Declared column limits of the warehouse tables (characters).
MAX_TRANSPONDER_HEX = 24
MAX_ORIGIN_COUNTRY = 100
MAX_CALLSIGN = 20

# Default covered region: latitude and longitude bounds, inclusive.
DEFAULT_BOX = {"lat_min": 45.8, "lat_max": 47.8, "lon_min": 5.9, "lon_max": 10.5}

# A flight ends after more than this many seconds without a signal.
SESSION_GAP_S = 1200
# Five-minute rule: a route point joins the route this many seconds after the last kept one.
WAYPOINT_MIN_GAP_S = 300
# The producer polls the API every 180 seconds.
POLL_INTERVAL_S = 180
