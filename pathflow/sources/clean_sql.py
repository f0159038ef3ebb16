"""Plain SQL statements of event validation, used to cross-check the Spark jobs.

They are written for DuckDB over views named after the tables (``app_events``)
and follow the rules in ``pathflow.sources.clean`` with independent means
(``strptime`` per layout instead of component extraction).
"""

# Event time parsed from its text (NULL when unreadable), as an expression over ``event_datetime``.
EVENT_TIME_SQL = r"""
    CASE
      WHEN regexp_full_match(event_datetime,
           '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN
        CASE
          WHEN regexp_full_match(event_datetime, '.*[+-]\d{2}:\d{2}')
               AND (CAST(regexp_extract(event_datetime, '([+-])(\d{2}):(\d{2})$', 2) AS INT) > 18
                    OR CAST(regexp_extract(event_datetime, '([+-])(\d{2}):(\d{2})$', 3) AS INT) > 59)
            THEN NULL
          ELSE
            try_strptime(replace(substr(event_datetime, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')
            + to_microseconds(CAST(COALESCE(NULLIF(substr(rpad(
                  regexp_extract(event_datetime, '\.(\d{1,9})', 1), 6, '0'), 1, 6), '000000'), '0')
                  AS BIGINT))
            - to_minutes(CASE WHEN regexp_full_match(event_datetime, '.*[+-]\d{2}:\d{2}') THEN
                (CASE WHEN regexp_extract(event_datetime, '([+-])(\d{2}):(\d{2})$', 1) = '-'
                      THEN -1 ELSE 1 END)
                * (CAST(regexp_extract(event_datetime, '([+-])(\d{2}):(\d{2})$', 2) AS BIGINT) * 60
                   + CAST(regexp_extract(event_datetime, '([+-])(\d{2}):(\d{2})$', 3) AS BIGINT))
                ELSE 0 END)
        END
      WHEN regexp_full_match(event_datetime, '\d{4}-\d{2}-\d{2}')
        THEN try_strptime(event_datetime, '%Y-%m-%d')
      WHEN regexp_full_match(event_datetime, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(event_datetime, '%d.%m.%Y %H:%M:%S')
      WHEN regexp_full_match(event_datetime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(event_datetime, '%d/%m/%Y %H:%M:%S')
      WHEN regexp_full_match(event_datetime, '\d{14}')
        THEN try_strptime(event_datetime, '%Y%m%d%H%M%S')
      WHEN regexp_full_match(event_datetime, '\d{9,10}')
        THEN make_timestamp(CAST(event_datetime AS BIGINT) * 1000000)
      WHEN regexp_full_match(event_datetime,
           '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT')
        THEN try_strptime(event_datetime, '%a, %d %b %Y %H:%M:%S GMT')
    END
"""

# Clean events: valid rows with their parsed UTC wall-clock time.
CLEAN_EVENTS_SQL = f"""
SELECT event_id, device_id, session_id, event_name, event_time FROM (
  SELECT event_id, device_id, session_id, event_name, {EVENT_TIME_SQL} AS event_time
  FROM app_events
) WHERE device_id IS NOT NULL AND session_id IS NOT NULL AND event_name IS NOT NULL
  AND event_time IS NOT NULL
"""

# Distinct dates of clean events, ascending.
EVENT_DATES_SQL = f"""
SELECT DISTINCT CAST(event_time AS DATE) AS event_date FROM ({CLEAN_EVENTS_SQL}) ORDER BY 1
"""

# One row per event id: the delivery received first, ties by the other columns, NULLs first.
DEDUP_EVENTS_SQL = """
SELECT event_id, device_id, session_id, event_name, event_datetime, event_json, os_name,
       app_version_name, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, device_id NULLS FIRST,
      session_id NULLS FIRST, event_name NULLS FIRST, event_datetime NULLS FIRST,
      event_json NULLS FIRST, os_name NULLS FIRST, app_version_name NULLS FIRST) AS rn
  FROM app_events)
WHERE rn = 1
"""

# Latest profile version per device.
DEVICES_CURRENT_SQL = """
SELECT device_id, updated_at, os_name, os_version, manufacturer, device_model, app_version_name,
       country_iso_code, city, install_datetime, tracker_name
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY updated_at DESC) AS rn
      FROM devices)
WHERE rn = 1
"""
