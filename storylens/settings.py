"""Business defaults of the engagement model.

Every operator takes these as keyword defaults, so a team can run the same
jobs with another time zone, rule list or threshold without code changes.
"""

from __future__ import annotations

import datetime as _dt

# Reporting time zone: local dates, hours and weekdays are Berlin wall clock.
REPORT_TZ = "Europe/Berlin"

# Ordered click-label rules: the first matching rule names the action.
# Each entry is (kind, pattern, action). "contains" compares lower-cased text
# by substring; "regex" matches the whole label case-sensitively.
LABEL_RULES: tuple[tuple[str, str, str], ...] = (
    ("contains", "share your story", "Open Form"),
    ("contains", "submit", "Submit"),
    ("contains", "send invite", "Send Invite"),
    ("contains", "invite your colleagues", "Open Invite"),
    ("contains", "cancel", "Cancel"),
    ("regex", r"^[0-9]+Yes$", "Delete"),
    ("contains", "read", "Read"),
    ("contains", "like", "Like"),
)
OTHER_ACTION = "Other"

# Actions of the contribution funnels; they are reportable without a story.
FUNNEL_ACTIONS: tuple[str, ...] = ("Open Form", "Submit", "Send Invite", "Open Invite", "Delete")

# Action columns of the summary tables, in report order, with their column names.
ACTION_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Read", "reads"),
    ("Like", "likes"),
    ("Open Form", "open_forms"),
    ("Submit", "submits"),
    ("Send Invite", "send_invites"),
    ("Open Invite", "open_invites"),
    ("Delete", "deletes"),
)

# Interactions are reads and likes.
INTERACTION_ACTIONS: tuple[str, ...] = ("Read", "Like")

# Gap buckets between consecutive session events: (label, exclusive upper bound in ms).
GAP_BUCKETS: tuple[tuple[str, int | None], ...] = (
    ("< 0.5s", 500),
    ("0.5-1s", 1000),
    ("1-2s", 2000),
    ("2-5s", 5000),
    ("5-10s", 10000),
    ("10-30s", 30000),
    ("30-60s", 60000),
    ("> 60s", None),
)
FIRST_EVENT_BUCKET = "First Event"

# Longest dwell credited to one read, in seconds.
READ_DWELL_CAP_SEC = 300.0
# Report tables a report bundle writes at the same time.
BUNDLE_CONCURRENT_WRITES = 4
# Hash sub-groups a top-n ranking splits each group into (see operators.ranking).
TOP_N_BUCKETS = 64
# Width of the time slices a large session is sequenced in (see enrich.sequence_events).
SESSION_SLICE_SEC = 60
# Sessions with more events than this are cut into slices; smaller ones stay whole.
LARGE_SESSION_EVENTS = 10_000
SESSION_END = "(session end)"
UNKNOWN_NEXT = "(unknown)"

# Read dwell buckets: (label, inclusive lower bound, exclusive upper bound) in seconds.
DWELL_BUCKETS: tuple[tuple[str, float | None, float | None], ...] = (
    ("< 5s", None, 5.0),
    ("5 - 15s", 5.0, 15.0),
    ("15 - 30s", 15.0, 30.0),
    ("30 - 60s", 30.0, 60.0),
    ("1 - 5 min", 60.0, 300.0),
    (">= 5 min (capped)", 300.0, None),
)
DWELL_UNKNOWN_BUCKET = "Unknown (session end)"

# Story list status codes.
STATUS_BY_CODE = {0: "pending", 1: "active", 2: "deleted"}

# Organisation snapshot columns and the visitor columns they become on events.
ORG_FIELDS: tuple[tuple[str, str], ...] = (
    ("gcrs_division_desc", "visitor_division"),
    ("gcrs_unit_desc", "visitor_unit"),
    ("gcrs_area_desc", "visitor_area"),
    ("gcrs_sector_desc", "visitor_sector"),
    ("gcrs_segment_desc", "visitor_segment"),
    ("gcrs_function_desc", "visitor_function"),
    ("ou_code", "visitor_ou_code"),
    ("work_location_country", "visitor_country"),
    ("work_location_region", "visitor_region"),
    ("job_title", "visitor_job_title"),
    ("job_family", "visitor_job_family"),
    ("management_level", "visitor_management_level"),
    ("cost_center", "visitor_cost_center"),
)
VISITOR_COLUMNS: tuple[str, ...] = tuple(v for _, v in ORG_FIELDS)

# Author attributes taken from the newest organisation snapshot.
AUTHOR_FIELDS: tuple[tuple[str, str], ...] = (
    ("work_location_country", "author_country"),
    ("gcrs_sector_desc", "author_business_sector"),
    ("gcrs_area_desc", "author_area"),
    ("gcrs_unit_desc", "author_unit"),
)

# Personnel numbers are eight digits with leading zeros.
GPN_WIDTH = 8

# Minimum estimated users per published telemetry group.
MIN_GROUP_USERS = 5
# Minimum events per profiled telemetry session (a noise filter, not anonymity).
MIN_SESSION_EVENTS = 5

# HyperLogLog precision: 2**12 = 4,096 registers, about 1.6% standard error.
SKETCH_LG_K = 12

# Report date of the bundled reports and telemetry look-backs.
DEFAULT_AS_OF = _dt.date(2026, 4, 27)
TELEMETRY_LOOKBACK_DAYS = 90
IDENTITY_LOOKBACK_DAYS = 30

# Paging limits of the event extract.
EXTRACT_MAX_JSON = 100_000
EXTRACT_MAX_CSV = 500_000

# Telemetry fields extracted from the property bag, in output order.
PAGE_FIELDS: tuple[str, ...] = (
    "SiteName", "PageName", "PageURL", "ComponentName", "ContentOwner", "ContentType",
    "PublishingDate", "Link_Type", "FileType_Label", "NewsCategory",
)
VIDEO_FIELDS: tuple[str, ...] = (
    "Video_Id", "Video_Title", "Video_Action", "Video_Type", "Video_Label", "Video_Duration",
)
SEARCH_FIELDS: tuple[str, ...] = (
    "deviceType", "queryText", "queryLanguage", "queryLengthChars", "queryLengthWords",
    "searchLatency", "searchAccuracy", "clickedTAB", "appliedFilter", "clickedPosition",
    "totalResultCount", "resultTitle", "resultUrl", "department",
)
