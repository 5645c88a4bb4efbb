"""DuckDB reference queries for the file delivery checks."""

from clickmill.plans.sql_parts import days
from clickmill.schemas import EVENT_COLUMNS

# Split the ``line`` column into CSV fields, converting empty fields to null.
FIELDS = """list_transform(
    regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1), lambda f: nullif(trim(f, '"'), '')
)"""

EVENT_LINES = r"""(
    SELECT *, split_part(path, '/', 2)::DATE AS batch_date,
        line_no = min(line_no) OVER (PARTITION BY path) AS is_header,
        max(landed_at) OVER (PARTITION BY path) > batch_date + INTERVAL 1453 MINUTE AS late
    FROM landing_lines
    WHERE regexp_full_match(path, 'events_input/\d{4}-\d\d-\d\d/events_[^/]*\.csv')
)"""


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Build SQL that parses ``expr`` as an integer, returning null if it is invalid."""
    return rf"if(regexp_full_match({expr}, '[+-]?\d+'), try_cast({expr} AS {sql_type}), NULL)"


def parse_number_sql(expr: str, sql_type: str = "DOUBLE") -> str:
    """Build SQL that parses ``expr`` as a decimal number, returning null if it is invalid."""
    return rf"if(regexp_full_match({expr}, '[-+.\deE]+'), try_cast({expr} AS {sql_type}), NULL)"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a timestamp, returning null if it is invalid."""
    formats = ["%Y-%m-%d %H:%M:%S UTC", "%Y-%m-%dT%H:%M:%SZ"]
    return f"try_strptime({expr}, {formats})::TIMESTAMPTZ"


# Typed event columns parsed from ``f``, a list of raw string fields.
TYPED_EVENT = f"""
    {parse_integer_sql("f[1]")} AS id, f[2] AS user_id, {parse_integer_sql("f[3]", "INT")} AS sequence_number,
    f[4] AS session_id, {parse_timestamp_sql("f[5]")} AS created_at, f[6] AS ip_address, f[7] AS city,
    f[8] AS state, f[9] AS postal_code, f[10] AS browser, f[11] AS traffic_source, f[12] AS uri,
    f[13] AS event_type
"""

LOAD_EVENT_FILES_BY_HEADER = f"""
WITH lines AS (SELECT *, {FIELDS} AS written FROM {EVENT_LINES}), headers AS (
    SELECT path, [regexp_replace(lower(n), '[^a-z0-9]', '', 'g') FOR n IN written] AS names
    FROM lines WHERE is_header
)
SELECT {TYPED_EVENT}, batch_date, split_part(path, '/', 3) AS file_name FROM (
    SELECT *, [written[list_position(names, replace(c, '_', ''))] FOR c IN {list(EVENT_COLUMNS)}] f
    FROM lines JOIN headers USING (path) WHERE NOT is_header AND line <> ''
)
"""

BATCH_ARRIVALS = f"""
SELECT day AS batch_date, count(DISTINCT path) AS files,
    coalesce(sum(strlen(line) + 1), 0)::BIGINT AS bytes, files > 0 AS ready,
    count(DISTINCT path) FILTER (late) AS late_files, max(landed_at) AS last_landed_at
FROM {days("2024-02-25", "2024-03-04")} LEFT JOIN {EVENT_LINES} l ON l.batch_date = day
GROUP BY day
"""

CHECK_FILE_HEADERS = f"""
SELECT path, len(names)::INT AS header_fields,
    list_min(list_filter(
        range(1, 15), lambda i: names[i] IS DISTINCT FROM {list(EVENT_COLUMNS)}[i]
    ))::INT AS first_mismatch,
    data_rows
FROM (
    SELECT path, split(max(line) FILTER (is_header), ',') AS names,
        count(*) FILTER (NOT is_header AND line <> '') AS data_rows
    FROM {EVENT_LINES} GROUP BY path
)
"""

QUARANTINE_MALFORMED_LINES = f"""
SELECT path, line_no, len(f)::INT AS field_count, concat_ws(',',
    if(f[1] IS NOT NULL AND {parse_integer_sql("f[1]")} IS NULL, 'id', NULL),
    if(f[3] IS NOT NULL AND {parse_integer_sql("f[3]", "INT")} IS NULL, 'sequence_number', NULL),
    if(f[5] IS NOT NULL AND {parse_timestamp_sql("f[5]")} IS NULL, 'created_at', NULL)
) AS bad_columns, line
FROM (SELECT *, {FIELDS} AS f FROM {EVENT_LINES} WHERE NOT is_header AND line <> '')
WHERE field_count <> 13 OR bad_columns <> ''
"""
