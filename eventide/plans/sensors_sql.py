"""DuckDB SQL stating what the sensor jobs return (tables as views named after
them).  Used by the tests to check the Spark jobs."""

# Valid readings of the line feed, one per seq.
READINGS = """
readings AS (
  SELECT seq, m['id'] AS id, TRY_CAST(m['ts'] AS BIGINT) AS ts, TRY_CAST(m['vc'] AS INTEGER) AS vc
  FROM (SELECT DISTINCT seq, line,
               regexp_extract(line, '^([^,]+),(-?[0-9]+),(-?[0-9]+),*$', ['id', 'ts', 'vc']) AS m
        FROM sensor_lines
        WHERE regexp_full_match(line, '([^,]+),(-?[0-9]+),(-?[0-9]+),*'))
  WHERE TRY_CAST(m['ts'] AS BIGINT) IS NOT NULL AND TRY_CAST(m['vc'] AS INTEGER) IS NOT NULL
)"""

# Readings with the arrival watermark W (largest ts of earlier readings).
TIMED = READINGS + """,
timed AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS W FROM readings
)"""

# Readings kept for pattern matching (not behind W - 5 s), in id order.
PATTERN_INPUT = TIMED + """,
kept AS (
  SELECT seq, id, ts, vc,
         row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS pos
  FROM timed WHERE W IS NULL OR ts >= W - 5000
)"""

PARSE_SENSOR_LINES_SQL = "WITH " + READINGS + " SELECT seq, id, ts, vc FROM readings"

READ_SENSOR_LINES_SQL = "SELECT line AS value FROM sensor_lines"

SENSOR_CSV_COUNT_BY_ID_SQL = "WITH " + READINGS + " SELECT id, count(*) AS cnt FROM readings GROUP BY id"

# Valid topic messages, one per (partition, offset).
TOPIC = """
msgs AS (
  SELECT DISTINCT msg_partition, msg_offset, msg_time, msg_value FROM sensor_messages
),
topic AS (
  SELECT msg_partition, msg_offset, msg_time,
         json_extract_string(msg_value, '$.id') AS id,
         CAST(json_extract(msg_value, '$.ts') AS BIGINT) AS ts,
         CAST(json_extract(msg_value, '$.vc') AS INTEGER) AS vc
  FROM msgs
  WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
    AND json_type(msg_value, '$.id') = 'VARCHAR'
    AND json_type(msg_value, '$.ts') IN ('BIGINT', 'UBIGINT')
    AND json_type(msg_value, '$.vc') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract(msg_value, '$.vc') AS INTEGER) IS NOT NULL
    AND TRY_CAST(json_extract(msg_value, '$.ts') AS BIGINT) IS NOT NULL
)"""

TOPIC_COUNT_BY_ID_SQL = "WITH " + TOPIC + " SELECT id, count(*) AS cnt FROM topic GROUP BY id"

UNION_SENSOR_SOURCES_SQL = ("WITH " + READINGS + "," + TOPIC +
                            " SELECT id, ts, vc, 'lines' AS source FROM readings"
                            " UNION ALL SELECT id, ts, vc, 'messages' FROM topic")

RENAME_READING_COLUMNS_SQL = ("WITH " + READINGS +
                              " SELECT seq, id AS sensor, ts AS event_ms, vc AS level FROM readings")

EVEN_LEVEL_FILTER_SQL = "WITH " + READINGS + " SELECT seq, id, ts, vc FROM readings WHERE vc % 2 = 0"

LEVEL_SQUARE_CUBE_FLAT_MAP_SQL = ("WITH " + READINGS + """
SELECT seq, 'square' AS kind, CAST(vc AS BIGINT) * vc AS value FROM readings WHERE vc % 2 = 0
UNION ALL
SELECT seq, 'cube', CAST(vc AS BIGINT) * vc * vc FROM readings WHERE vc % 2 = 0""")

LEVEL_ARITHMETIC_SQL = ("WITH " + READINGS + """
SELECT seq, CAST(vc AS BIGINT) * vc AS vc_sq, vc % 2 = 0 AS is_even,
       CAST(trunc(ts / 1000) AS BIGINT) AS ts_s, CAST(abs(vc - 50) AS INTEGER) AS dist50
FROM readings""")

SQL_VIEW_QUERY_SQL = "WITH " + READINGS + " SELECT seq, id, ts, vc FROM readings WHERE id = 'sensor_1'"

PARTITION_BY_LEVEL_PARITY_SQL = ("WITH " + READINGS +
                                 " SELECT seq, id, ts, vc, CAST(((vc % 2) + 2) % 2 AS INTEGER) AS parity FROM readings")

REBALANCE_READINGS_SQL = "WITH " + READINGS + " SELECT seq, id, ts, vc FROM readings"

SENSOR_JUMP_ALERTS_SQL = ("WITH " + READINGS + """,
j AS (SELECT seq, id, ts, vc, coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS prev_vc FROM readings)
SELECT seq, id, ts, vc, prev_vc FROM j WHERE abs(vc - prev_vc) >= 10""")

FIRST_DISTINCT_READINGS_SQL = ("WITH " + READINGS + """
SELECT id, vc, min(seq) AS seq, arg_min(ts, seq) AS ts FROM readings GROUP BY id, vc""")

ROLLING_SUM_MIN_MAX_SQL = ("WITH " + READINGS + """
SELECT seq, id,
       first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS first_ts,
       CAST(sum(vc) OVER w AS BIGINT) AS vc_sum, max(vc) OVER w AS vc_max, min(vc) OVER w AS vc_min
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

ROLLING_MAX_BY_READING_SQL = ("WITH " + READINGS + """,
r AS (SELECT seq, id, max({'vc': vc, 'seq': seq, 'ts': ts}) OVER (PARTITION BY id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM readings)
SELECT seq, id, m.seq AS max_seq, m.ts AS max_ts, m.vc AS max_vc FROM r""")

ROLLING_REDUCE_READINGS_SQL = ("WITH " + READINGS + """
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS vc_sum
FROM readings""")

RUNNING_READING_COUNT_SQL = ("WITH " + READINGS + """
SELECT seq, id, count(*) OVER (ORDER BY seq) AS n_all, count(*) OVER (PARTITION BY id ORDER BY seq) AS n_id
FROM readings""")

RETRACT_CHANGELOG_SUMS_SQL = ("WITH " + READINGS + """,
r AS (SELECT seq, id, vc,
             CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq) AS BIGINT) AS new_sum,
             count(*) OVER (PARTITION BY id ORDER BY seq) AS n
      FROM readings WHERE vc >= 20)
SELECT seq, id, false AS is_add, new_sum - vc AS vc_sum FROM r WHERE n > 1
UNION ALL
SELECT seq, id, true, new_sum FROM r""")

RUNNING_TOP3_LEVELS_SQL = ("WITH " + READINGS + """
SELECT seq, id,
       list_slice(list_reverse_sort(list(vc) OVER (PARTITION BY id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), 1, 3) AS top3
FROM readings""")

TOP2_LEVELS_PER_SENSOR_SQL = ("WITH " + READINGS + """,
r AS (SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rnk FROM readings)
SELECT id, vc, CAST(rnk AS INTEGER) AS rnk FROM r WHERE rnk <= 2""")

LEVEL_SUM_AT_LEAST_20_SQL = ("WITH " + READINGS +
                             " SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM readings WHERE vc >= 20 GROUP BY id")

EVENT_TIME_WATERMARKS_SQL = ("WITH " + TIMED + """
SELECT seq, id, ts, W - 3000 AS wm, coalesce(ts <= W - 3000, false) AS late FROM timed""")

# Window classes: W - 3 s against the 5 s window end, with 2 s lateness.
CLASSES = TIMED + """,
cls AS (
  SELECT *, ts - ((ts % 5000) + 5000) % 5000 AS w_start_ms,
         ts - ((ts % 5000) + 5000) % 5000 + 5000 AS w_end_ms,
         CASE WHEN W IS NULL OR W - 3000 < ts - ((ts % 5000) + 5000) % 5000 + 5000 THEN 'on_time'
              WHEN W - 3000 < ts - ((ts % 5000) + 5000) % 5000 + 7000 THEN 'late'
              ELSE 'dropped' END AS class
  FROM timed
)"""

WATERMARKED_WINDOW_SUMS_SQL = ("WITH " + CLASSES + """
SELECT id, make_timestamp(w_start_ms * 1000) AS w_start, make_timestamp(w_end_ms * 1000) AS w_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM cls WHERE class = 'on_time' GROUP BY id, w_start_ms, w_end_ms""")

WINDOW_READING_LISTS_SQL = ("WITH " + CLASSES + """
SELECT id, make_timestamp(w_start_ms * 1000) AS w_start, make_timestamp(w_end_ms * 1000) AS w_end,
       list(vc ORDER BY ts, seq) AS vcs
FROM cls WHERE class = 'on_time' GROUP BY id, w_start_ms, w_end_ms""")

ALLOWED_LATENESS_WINDOW_SUMS_SQL = ("WITH " + CLASSES + """
SELECT id, make_timestamp(w_start_ms * 1000) AS w_start, make_timestamp(w_end_ms * 1000) AS w_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum, 1 + count(*) FILTER (WHERE class = 'late') AS n_firings
FROM cls WHERE class <> 'dropped' GROUP BY id, w_start_ms, w_end_ms""")

LATE_READING_SIDE_OUTPUT_SQL = ("WITH " + CLASSES + """
SELECT seq, id, ts, vc, make_timestamp(w_end_ms * 1000) AS w_end FROM cls WHERE class = 'dropped'""")

OVER_RUNNING_SUM_SQL = ("WITH " + TIMED + """
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts, seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_vc
FROM timed WHERE W IS NULL OR ts >= W - 1000""")

OVER_TWO_ROW_SUM_SQL = ("WITH " + TIMED + """
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts, seq
                     ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum2
FROM timed WHERE W IS NULL OR ts >= W - 5000""")

EVENT_TIME_TIMER_MARKERS_SQL = "WITH " + READINGS + " SELECT DISTINCT id, ts + 5000 AS fire_ts FROM readings"

SWITCH_CONTROLLED_READINGS_SQL = ("WITH " + READINGS + """,
ctl AS (SELECT ts, arg_max(value, seq) AS value FROM control_switch GROUP BY ts),
cur AS (SELECT r.seq, r.id, r.ts, c.value,
               row_number() OVER (PARTITION BY r.seq ORDER BY c.ts DESC NULLS LAST) AS k
        FROM readings r LEFT JOIN ctl c ON c.ts <= r.ts)
SELECT seq, id, ts, CASE WHEN value = '1' THEN 'one' WHEN value = '0' THEN 'zero' ELSE 'other' END AS branch
FROM cur WHERE k = 1""")

SENSOR_SIDE_OUTPUT_ROUTING_SQL = ("WITH " + READINGS + """
SELECT seq, id, ts, vc, CASE WHEN lower(id) = 'sensor_1' THEN 'main' ELSE 'side' END AS route
FROM readings WHERE lower(id) IN ('sensor_1', 'sensor_2')""")

SENSOR_TOPIC_WINDOW_SUMS_SQL = ("WITH " + TOPIC + """,
t AS (SELECT *, max(ts) OVER (ORDER BY msg_time, msg_partition, msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS W,
             ts - ((ts % 5000) + 5000) % 5000 AS w_start_ms
      FROM topic)
SELECT id, make_timestamp(w_start_ms * 1000) AS w_start, make_timestamp((w_start_ms + 5000) * 1000) AS w_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM t WHERE W IS NULL OR w_start_ms + 5000 > W - 3000 GROUP BY id, w_start_ms""")

SENSOR_PIPE_EXPORT_SQL = "WITH " + READINGS + " SELECT id, ts, vc FROM readings WHERE id = 'sensor_1'"

SENSOR_RUNNING_SUM_STORE_SQL = ("WITH " + READINGS + """
SELECT id, arg_min(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc_sum FROM readings GROUP BY id""")

SENSOR_LATEST_DOCUMENT_SQL = ("WITH " + READINGS + """
SELECT id, max(seq) AS seq, arg_max(ts, seq) AS ts, arg_max(vc, seq) AS vc FROM readings GROUP BY id""")

SENSOR_ID_LENGTH_UDF_SQL = "WITH " + READINGS + " SELECT seq, id, CAST(length(id) AS INTEGER) AS id_len FROM readings"

SENSOR_ID_SPLIT_UDTF_SQL = ("WITH " + READINGS + """,
parts AS (SELECT seq, id, string_split(rtrim(id, '_'), '_') AS p, rtrim(id, '_') = '' AS none FROM readings)
SELECT seq, id, unnest(p) AS word FROM parts WHERE NOT none""")

LEVELS_SQUARED_WITH_RESOURCE_SQL = "WITH " + READINGS + " SELECT seq, id, CAST(vc AS BIGINT) * vc AS vc_sq FROM readings"

MATCH_SINGLE_SQL = "WITH " + PATTERN_INPUT + " SELECT id, seq, ts, vc FROM kept WHERE vc >= 100"

MATCH_CONDITIONS_SQL = ("WITH " + PATTERN_INPUT +
                        " SELECT id, seq, ts, vc FROM kept WHERE (vc >= 60 AND vc <= 80) OR vc = 0")

MATCH_NEXT_SQL = ("WITH " + PATTERN_INPUT + """
SELECT a.id, a.seq AS a_seq, b.seq AS b_seq, a.ts AS a_ts, b.ts AS b_ts
FROM kept a JOIN kept b ON a.id = b.id AND b.pos = a.pos + 1
WHERE a.vc >= 60 AND b.vc < 60""")

MATCH_FOLLOWED_BY_SQL = ("WITH " + PATTERN_INPUT + """,
firsts AS (SELECT a.id, a.seq AS a_seq, a.ts AS a_ts, arg_min(b.seq, b.pos) AS b_seq, arg_min(b.ts, b.pos) AS b_ts
           FROM kept a JOIN kept b ON a.id = b.id AND b.pos > a.pos AND b.vc <= 80
           WHERE a.vc >= 100 GROUP BY a.id, a.seq, a.ts)
SELECT id, a_seq, b_seq, a_ts, b_ts FROM firsts WHERE b_ts - a_ts <= 3600000""")

MATCH_FOLLOWED_BY_ANY_SQL = ("WITH " + PATTERN_INPUT + """
SELECT a.id, a.seq AS a_seq, b.seq AS b_seq, a.ts AS a_ts, b.ts AS b_ts
FROM kept a JOIN kept b ON a.id = b.id AND b.pos > a.pos
WHERE a.vc >= 100 AND b.vc <= 80 AND b.ts - a.ts <= 3600000""")

# The subsequence of readings of at least 100, numbered per id.
HIGH = PATTERN_INPUT + """,
high AS (SELECT seq, id, ts, row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS hpos FROM kept WHERE vc >= 100)"""

MATCH_REPEAT_SQL = ("WITH " + HIGH + """
SELECT a.id, a.seq AS first_seq, CAST(b.hpos - a.hpos + 1 AS INTEGER) AS n,
       (SELECT list(h.seq ORDER BY h.hpos) FROM high h WHERE h.id = a.id AND h.hpos BETWEEN a.hpos AND b.hpos) AS seqs
FROM high a JOIN high b ON a.id = b.id AND b.hpos > a.hpos
WHERE b.ts - a.ts <= 600000""")

MATCH_CONSECUTIVE_SQL = ("WITH " + PATTERN_INPUT + """
SELECT a.id, a.seq AS first_seq, b.seq AS second_seq
FROM kept a JOIN kept b ON a.id = b.id AND b.pos = a.pos + 1 WHERE a.vc >= 100 AND b.vc >= 100""")

MATCH_COMBINATIONS_SQL = ("WITH " + HIGH + """
SELECT a.id, a.seq AS first_seq, b.seq AS second_seq
FROM high a JOIN high b ON a.id = b.id AND b.hpos > a.hpos WHERE b.ts - a.ts <= 600000""")

MATCH_OPTIONAL_NEXT_SQL = ("WITH " + HIGH + """,
hp AS (SELECT h.*, k.pos FROM high h JOIN kept k ON h.seq = k.seq)
SELECT id, seq AS e_seq, []::BIGINT[] AS a_seqs FROM kept WHERE vc <= 80
UNION ALL
SELECT a2.id, e.seq, [a1.seq, a2.seq]
FROM hp a1 JOIN hp a2 ON a1.id = a2.id AND a2.hpos = a1.hpos + 1
JOIN kept e ON e.id = a2.id AND e.pos = a2.pos + 1
WHERE e.vc <= 80""")

SENSOR_QUARANTINE_STREAM_SQL = PARSE_SENSOR_LINES_SQL

SENSOR_HOURLY_LEVELS_SQL = ("WITH " + READINGS + """
SELECT id, make_timestamp((ts - ((ts % 3600000) + 3600000) % 3600000) * 1000) AS w_start, count(*) AS n,
       min(vc) AS vc_min, max(vc) AS vc_max, avg(vc) AS vc_avg
FROM readings GROUP BY ALL""")

LEVEL_SPREAD_UDAF_SQL = ("WITH " + READINGS + """
SELECT id, make_timestamp((ts - ((ts % 3600000) + 3600000) % 3600000) * 1000) AS w_start,
       CAST(max(vc) AS BIGINT) - min(vc) AS spread
FROM readings GROUP BY ALL""")
