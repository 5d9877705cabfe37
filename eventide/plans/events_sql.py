"""DuckDB SQL stating what the clickstream, ad, login, marketing, order and
text-feed jobs return (tables as views named after them)."""

# ------------------------------------------------------------- clickstream

EVENTS = """
ev AS (SELECT DISTINCT seq, user_id, item_id, category_id, behavior, ts FROM user_behavior),
timed AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS W FROM ev)"""

PAGE_VIEW_COUNT_SQL = "WITH " + EVENTS + " SELECT count(*) AS pv FROM ev WHERE lower(behavior) = 'pv'"

UNIQUE_VISITOR_COUNT_SQL = ("SELECT count(DISTINCT user_id) AS uv FROM user_behavior WHERE lower(behavior) = 'pv'")

WINDOWED_UNIQUE_VISITORS_SQL = ("WITH " + EVENTS + """,
v AS (SELECT user_id, ts - ((ts % 5) + 5) % 5 AS ws, W FROM timed WHERE behavior = 'pv')
SELECT make_timestamp(ws * 1000000) AS w_start, make_timestamp((ws + 5) * 1000000) AS w_end,
       count(DISTINCT user_id) AS uv
FROM v WHERE W IS NULL OR ws + 5 > W - 5 GROUP BY ws""")

CUMULATIVE_UNIQUE_VISITORS_SQL = """
WITH v AS (SELECT user_id, ts - ((ts % 5) + 5) % 5 AS ws FROM user_behavior WHERE behavior = 'pv'),
firsts AS (SELECT user_id, min(ws) AS ws FROM v GROUP BY user_id),
wins AS (SELECT DISTINCT ws FROM v),
news AS (SELECT ws, count(*) AS n FROM firsts GROUP BY ws)
SELECT make_timestamp(w.ws * 1000000) AS w_start, make_timestamp((w.ws + 5) * 1000000) AS w_end,
       CAST(sum(coalesce(n.n, 0)) OVER (ORDER BY w.ws) AS BIGINT) AS uv
FROM wins w LEFT JOIN news n ON w.ws = n.ws"""

# Views expanded into the sliding windows they were still allowed into.
SLIDING_VIEWS = EVENTS + """,
win AS (SELECT item_id, category_id, (floor(ts / 600)::BIGINT + i) * 600 AS w_end_s, W
        FROM timed, range(1, 7) t(i) WHERE behavior = 'pv'),
kept AS (SELECT * FROM win WHERE W IS NULL OR w_end_s > W - 5)"""

HOT_ITEMS_SLIDING_SQL = ("WITH " + SLIDING_VIEWS + """,
c AS (SELECT w_end_s, item_id, count(*) AS item_count FROM kept GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY w_end_s ORDER BY item_count DESC, item_id) AS rk FROM c)
SELECT make_timestamp(w_end_s * 1000000) AS w_end, CAST(rk AS INTEGER) AS rk, item_id, item_count
FROM r WHERE rk <= 3""")

RANK_VIEWED_ITEMS_PER_WINDOW_SQL = ("WITH " + SLIDING_VIEWS + """,
c AS (SELECT w_end_s, item_id, count(*) AS item_count FROM kept GROUP BY ALL)
SELECT make_timestamp(w_end_s * 1000000) AS w_end, item_id, item_count,
       CAST(row_number() OVER (PARTITION BY w_end_s ORDER BY item_count DESC, item_id) AS INTEGER) AS rk
FROM c""")

HOT_CATEGORIES_SLIDING_SQL = ("WITH " + SLIDING_VIEWS + """,
c AS (SELECT w_end_s, category_id, count(*) AS cat_count FROM kept WHERE category_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY w_end_s ORDER BY cat_count DESC, category_id) AS rk FROM c)
SELECT make_timestamp(w_end_s * 1000000) AS w_end, CAST(rk AS INTEGER) AS rk, category_id, cat_count
FROM r WHERE rk <= 3""")

HOT_ITEMS_HOURLY_SQL = ("WITH " + EVENTS + """,
v AS (SELECT item_id, ts - ((ts % 3600) + 3600) % 3600 + 3600 AS we, W FROM timed WHERE behavior = 'pv'),
c AS (SELECT we, item_id, count(*) AS item_count FROM v WHERE W IS NULL OR we > W - 5 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY item_count DESC, item_id) AS rk FROM c)
SELECT item_id, we * 1000 AS w_end_ms, item_count, CAST(rk AS INTEGER) AS rk FROM r WHERE rk <= 3""")

HOURLY_BEHAVIOR_FUNNEL_SQL = ("WITH " + EVENTS + """,
n AS (SELECT user_id, lower(trim(behavior)) AS b, ts - ((ts % 3600) + 3600) % 3600 AS hs FROM ev)
SELECT make_timestamp(hs * 1000000) AS w_start, b AS behavior, count(*) AS n_events,
       count(DISTINCT user_id) AS n_users
FROM n WHERE b IN ('pv', 'cart', 'fav', 'buy') GROUP BY hs, b""")

USER_BEHAVIOR_SESSIONS_SQL = ("WITH " + EVENTS + """,
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) <= 1800 THEN 0 ELSE 1 END AS brk
      FROM ev),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts, seq) AS sid FROM g)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS s_start, make_timestamp((max(ts) + 1800) * 1000000) AS s_end,
       count(*) AS n_events, count(*) FILTER (WHERE behavior = 'pv') AS n_views,
       count(DISTINCT item_id) AS n_items
FROM s GROUP BY user_id, sid""")

DEDUP_REDELIVERED_EVENTS_SQL = "SELECT DISTINCT seq, user_id, item_id, category_id, behavior, ts FROM user_behavior"

EPOCH_TO_TIMESTAMP_SQL = ("WITH " + EVENTS + """
SELECT seq, make_timestamp(ts * 1000000) AS event_time,
       make_timestamp((ts - ((ts % 3600) + 3600) % 3600) * 1000000) AS event_hour FROM ev""")

LATE_ARRIVAL_PROFILE_SQL = ("WITH " + EVENTS + """
SELECT make_timestamp((ts - ((ts % 3600) + 3600) % 3600) * 1000000) AS w_start,
       CASE WHEN W IS NULL OR W - ts <= 5 THEN 'on_time' WHEN W - ts <= 3600 THEN 'late_minutes'
            ELSE 'late_hours' END AS band,
       count(*) AS n
FROM timed GROUP BY ALL""")

# ------------------------------------------------------------- ads

CLICKS = """
clicks AS (SELECT DISTINCT seq, user_id, ad_id, province, city, ts FROM ad_click_log)"""

AD_CLICK_BLACKLIST_SQL = ("WITH " + CLICKS + """,
c AS (SELECT user_id, ad_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day, count(*) AS c
      FROM clicks GROUP BY ALL)
SELECT user_id, ad_id, day, k AS n, 'pass' AS route FROM c, range(1, 100) t(k) WHERE k <= c
UNION ALL
SELECT user_id, ad_id, day, 100, 'warn' FROM c WHERE c >= 100""")

LOCAL_CLICK_DAY_SQL = ("WITH " + CLICKS + """
SELECT seq, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day,
       make_timestamp(((floor((ts + 28800) / 86400)::BIGINT + 1) * 86400 - 28800) * 1000000) AS next_midnight
FROM clicks""")

PROVINCE_AD_CLICKS_HOURLY_SQL = ("WITH " + CLICKS + """
SELECT make_timestamp((ts - ((ts % 3600) + 3600) % 3600) * 1000000) AS w_start, lower(trim(province)) AS province,
       ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM clicks GROUP BY ALL""")

TOP_ADS_PER_PROVINCE_DAY_SQL = ("WITH " + CLICKS + """,
c AS (SELECT lower(trim(province)) AS province, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day,
             ad_id, count(*) AS clicks FROM clicks GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY province, day ORDER BY clicks DESC, ad_id) AS rk FROM c)
SELECT province, day, CAST(rk AS INTEGER) AS rk, ad_id, clicks FROM r WHERE rk <= 3""")

# ------------------------------------------------------------- logins

LOGIN_FAILURE_ALERTS_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, event_type, ts FROM login_log WHERE event_type IN ('fail', 'success')),
n AS (SELECT *, lead(seq) OVER w AS nseq, lead(ts) OVER w AS nts, lead(event_type) OVER w AS ntype
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS first_seq, nseq AS second_seq, ts AS first_ts, nts AS second_ts
FROM n WHERE event_type = 'fail' AND ntype = 'fail' AND nts - ts <= 2"""

# ------------------------------------------------------------- marketing

CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, count(*) AS n
FROM (SELECT DISTINCT seq, user_id, behavior, channel, ts FROM marketing_log) GROUP BY ALL"""

# ------------------------------------------------------------- orders

ORDER_TIMEOUT_WATCH_SQL = """
WITH e AS (SELECT DISTINCT seq, order_id, event_type, ts FROM order_log),
o AS (SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c,
             min(ts) FILTER (WHERE event_type <> 'create') AS p FROM e GROUP BY order_id)
SELECT order_id, 'paid' AS status FROM o WHERE p - c <= 900 AND abs(p - c) <= 1200
UNION ALL SELECT order_id, 'paid_late' FROM o WHERE p - c > 900 AND p - c <= 1200
UNION ALL SELECT order_id, 'timed_out' FROM o WHERE c IS NOT NULL AND (p IS NULL OR abs(p - c) > 1200)
UNION ALL SELECT order_id, 'pay_without_create' FROM o WHERE p IS NOT NULL AND (c IS NULL OR abs(p - c) > 1200)"""

PAYS = """
pays AS (SELECT DISTINCT seq, order_id, event_type, tx_id, ts FROM order_log
         WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
receipts AS (SELECT DISTINCT seq, tx_id, pay_channel, ts FROM receipt_log)"""

PAYMENT_RECEIPT_WINDOW_JOIN_SQL = ("WITH " + PAYS + """
SELECT p.tx_id, p.order_id, p.seq AS order_seq, r.seq AS receipt_seq, p.ts AS pay_ts, r.ts AS receipt_ts,
       make_timestamp((p.ts - ((p.ts % 5) + 5) % 5) * 1000000) AS w_start
FROM pays p JOIN receipts r ON p.tx_id = r.tx_id
 AND p.ts - ((p.ts % 5) + 5) % 5 = r.ts - ((r.ts % 5) + 5) % 5""")

PAYMENT_RECEIPT_INTERVAL_JOIN_SQL = ("WITH " + PAYS + """
SELECT p.tx_id, p.order_id, p.seq AS order_seq, r.seq AS receipt_seq, p.ts AS pay_ts, r.ts AS receipt_ts
FROM pays p JOIN receipts r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - 2 AND p.ts + 3""")

CONNECT_ORDERS_RECEIPTS_SQL = """
SELECT 'order' AS side, seq, tx_id, ts, order_id, event_type, NULL::VARCHAR AS pay_channel
FROM (SELECT DISTINCT * FROM order_log)
UNION ALL
SELECT 'receipt', seq, tx_id, ts, NULL::BIGINT, NULL::VARCHAR, pay_channel FROM (SELECT DISTINCT * FROM receipt_log)"""

# Symmetric waiting buffer, stated as a recursive scan per transaction id.
PAYMENT_RECONCILIATION_SQL = """
WITH RECURSIVE rows_ AS (
  SELECT tx_id, 0 AS side, seq, ts, order_id, NULL::VARCHAR AS pay_channel
  FROM (SELECT DISTINCT * FROM order_log) WHERE tx_id IS NOT NULL AND tx_id <> ''
  UNION ALL
  SELECT tx_id, 1, seq, ts, NULL::BIGINT, pay_channel FROM (SELECT DISTINCT * FROM receipt_log)
),
seqd AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts, side, seq) AS i FROM rows_),
scan(tx_id, i, w_side, w_seq, w_ts, w_order, w_chan, m_l, m_r) AS (
  SELECT tx_id, i, side, seq, ts, order_id, pay_channel, NULL::BIGINT, NULL::BIGINT FROM seqd WHERE i = 1
  UNION ALL
  SELECT s.tx_id, n.i,
         CASE WHEN s.w_side IS NULL OR s.w_side = n.side THEN n.side ELSE NULL END,
         CASE WHEN s.w_side IS NULL OR s.w_side = n.side THEN n.seq ELSE NULL END,
         CASE WHEN s.w_side IS NULL OR s.w_side = n.side THEN n.ts ELSE NULL END,
         CASE WHEN s.w_side IS NULL OR s.w_side = n.side THEN n.order_id ELSE NULL END,
         CASE WHEN s.w_side IS NULL OR s.w_side = n.side THEN n.pay_channel ELSE NULL END,
         CASE WHEN s.w_side IS NOT NULL AND s.w_side <> n.side THEN (CASE WHEN n.side = 0 THEN n.seq ELSE s.w_seq END) END,
         CASE WHEN s.w_side IS NOT NULL AND s.w_side <> n.side THEN (CASE WHEN n.side = 1 THEN n.seq ELSE s.w_seq END) END
  FROM scan s JOIN seqd n ON n.tx_id = s.tx_id AND n.i = s.i + 1
)
SELECT s.tx_id, o.order_id, o.seq AS order_seq, o.ts AS order_ts, r.seq AS receipt_seq, r.ts AS receipt_ts,
       r.pay_channel
FROM scan s JOIN rows_ o ON o.tx_id = s.tx_id AND o.side = 0 AND o.seq = s.m_l
JOIN rows_ r ON r.tx_id = s.tx_id AND r.side = 1 AND r.seq = s.m_r"""

# ------------------------------------------------------------- text feed

TOKENS = """
tok AS (SELECT line_no, received_ms,
               CASE WHEN line = '' THEN ['']
                    WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ' '), ' ') END AS t
        FROM word_lines),
words AS (SELECT line_no, received_ms, unnest(t) AS word FROM tok)"""

WORD_COUNT_BATCH_SQL = "WITH " + TOKENS + " SELECT word, count(*) AS n FROM words GROUP BY word"

WINDOWED_WORD_COUNT_SQL = ("WITH " + TOKENS + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, word, count(*) AS n
FROM (SELECT word, received_ms - ((received_ms % 5000) + 5000) % 5000 AS ws FROM words) GROUP BY ALL""")

SLIDING_WINDOW_WORD_COUNT_SQL = ("WITH " + TOKENS + """
SELECT make_timestamp(ws * 1000) AS w_start, make_timestamp((ws + 10000) * 1000) AS w_end, word, count(*) AS n
FROM (SELECT word, received_ms - ((received_ms % 5000) + 5000) % 5000 - k * 5000 AS ws FROM words, range(0, 2) t(k))
GROUP BY ALL""")

SESSION_WORD_COUNT_SQL = ("WITH " + TOKENS + """,
g AS (SELECT word, received_ms AS t,
             CASE WHEN received_ms - lag(received_ms) OVER (PARTITION BY word ORDER BY received_ms) <= 5000
                  THEN 0 ELSE 1 END AS brk FROM words),
s AS (SELECT *, sum(brk) OVER (PARTITION BY word ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g)
SELECT word, make_timestamp(min(t) * 1000) AS s_start, make_timestamp((max(t) + 5000) * 1000) AS s_end, count(*) AS n
FROM s GROUP BY word, sid""")

LINE_STRING_FUNCTIONS_SQL = ("WITH " + TOKENS + """
SELECT w.line_no, CAST(length(w.line) AS INTEGER) AS n_chars, CAST(len(t) AS INTEGER) AS n_tokens,
       t[1] AS first_token, t[-1] AS last_token, lower(t[1]) = lower(t[-1]) AS same_ends,
       t[1] || '_' || t[-1] AS joined
FROM tok JOIN word_lines w USING (line_no)""")

# ------------------------------------------------------------- continuous forms (final results)

WORD_COUNT_STREAM_SQL = WORD_COUNT_BATCH_SQL

CHANNEL_COUNTS_STREAM_SQL = CHANNEL_BEHAVIOR_COUNTS_SQL

UNIQUE_VISITOR_STREAM_SQL = UNIQUE_VISITOR_COUNT_SQL

HOT_ITEMS_SLIDING_STREAM_SQL = HOT_ITEMS_SLIDING_SQL

LOGIN_ALERT_STREAM_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, event_type, ts FROM login_log),
t AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS W FROM a),
k AS (SELECT * FROM t WHERE (W IS NULL OR ts >= W - 5) AND event_type IN ('fail', 'success')),
n AS (SELECT *, lead(seq) OVER w AS nseq, lead(ts) OVER w AS nts, lead(event_type) OVER w AS ntype
      FROM k WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS first_seq, nseq AS second_seq, ts AS first_ts, nts AS second_ts
FROM n WHERE event_type = 'fail' AND ntype = 'fail' AND nts - ts <= 2"""

AD_BLACKLIST_STREAM_SQL = """
WITH clicks AS (SELECT DISTINCT seq, user_id, ad_id, ts FROM ad_click_log),
t AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS W,
             (floor((ts + 28800) / 86400)::BIGINT + 1) * 86400 - 28800 AS next_midnight FROM clicks),
c AS (SELECT user_id, ad_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day, count(*) AS c
      FROM t WHERE W IS NULL OR W - 20 < next_midnight GROUP BY ALL)
SELECT user_id, ad_id, day, k AS n, 'pass' AS route FROM c, range(1, 100) r(k) WHERE k <= c
UNION ALL
SELECT user_id, ad_id, day, 100, 'warn' FROM c WHERE c >= 100"""

ORDER_TIMEOUT_STREAM_SQL = """
WITH e AS (SELECT DISTINCT seq, order_id, event_type, ts FROM order_log),
o AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS W,
             row_number() OVER (PARTITION BY order_id ORDER BY seq) AS k FROM e),
p AS (SELECT a.order_id, a.event_type AS t1, a.ts AS ts1, b.event_type AS t2, b.ts AS ts2,
             b.ts IS NOT NULL AND a.ts + 1200 <= b.W - 20 AS fired
      FROM o a LEFT JOIN o b ON a.order_id = b.order_id AND b.k = 2 WHERE a.k = 1),
q AS (SELECT *, CASE WHEN t1 = 'create' THEN ts1 ELSE ts2 END AS c,
             CASE WHEN t1 = 'create' THEN ts2 ELSE ts1 END AS pp FROM p)
SELECT order_id, CASE WHEN t1 = 'create' THEN 'timed_out' ELSE 'pay_without_create' END AS status
FROM q WHERE t2 IS NULL OR fired
UNION ALL
SELECT order_id, CASE WHEN t2 = 'create' THEN 'timed_out' ELSE 'pay_without_create' END FROM q WHERE fired
UNION ALL
SELECT order_id, CASE WHEN pp - c <= 900 THEN 'paid' ELSE 'paid_late' END
FROM q WHERE t2 IS NOT NULL AND NOT fired AND abs(pp - c) <= 1200
UNION ALL
SELECT order_id, s FROM q, (VALUES ('timed_out'), ('pay_without_create')) v(s)
WHERE t2 IS NOT NULL AND NOT fired AND abs(pp - c) > 1200"""

# ------------------------------------------------------------- bursts

AD_CLICK_BURSTS_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, ad_id, ts FROM ad_click_log),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id, ad_id ORDER BY ts, seq) <= 10 THEN 0 ELSE 1 END
             AS brk FROM c),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id, ad_id ORDER BY ts, seq) AS sid FROM g)
SELECT user_id, ad_id, make_timestamp(min(ts) * 1000000) AS burst_start, make_timestamp(max(ts) * 1000000) AS burst_end,
       count(*) AS clicks
FROM s GROUP BY user_id, ad_id, sid HAVING count(*) >= 100"""

LOGIN_ATTACK_BURSTS_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, event_type, ts FROM login_log),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) <= 5 THEN 0 ELSE 1 END AS brk
      FROM a),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts, seq) AS sid FROM g)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS burst_start, make_timestamp(max(ts) * 1000000) AS burst_end,
       count(*) AS attempts, count(*) FILTER (WHERE lower(event_type) = 'fail') AS fails
FROM s GROUP BY user_id, sid HAVING count(*) >= 5"""

UNMATCHED_RECEIPTS_SQL = """
SELECT seq, tx_id, pay_channel, ts FROM (SELECT DISTINCT seq, tx_id, pay_channel, ts FROM receipt_log) r
WHERE NOT EXISTS (SELECT 1 FROM order_log o WHERE o.tx_id = r.tx_id)"""

DAILY_SETTLEMENT_REPORT_SQL = """
WITH p AS (SELECT tx_id, min(ts) AS t FROM order_log WHERE event_type = 'pay' AND tx_id <> '' GROUP BY tx_id),
r AS (SELECT tx_id, min(ts) AS t FROM receipt_log WHERE tx_id <> '' GROUP BY tx_id)
SELECT CAST(make_timestamp((coalesce(p.t, r.t) + 8 * 3600) * 1000000) AS DATE) AS day,
       CASE WHEN r.t IS NULL THEN 'no_receipt' WHEN p.t IS NULL THEN 'no_payment' ELSE 'settled' END AS status,
       count(*) AS n
FROM p FULL JOIN r USING (tx_id) GROUP BY ALL"""

USER_PROFILE_STORE_SQL = """
WITH shop AS (SELECT DISTINCT seq, user_id, item_id, behavior, ts FROM user_behavior),
ads AS (SELECT DISTINCT seq, user_id, ts FROM ad_click_log),
logins AS (SELECT DISTINCT seq, user_id, event_type, ts FROM login_log),
apps AS (SELECT DISTINCT seq, user_id, behavior, channel, ts FROM marketing_log),
seen AS (SELECT user_id, ts * 1000 AS ms FROM shop UNION ALL SELECT user_id, ts * 1000 FROM ads
         UNION ALL SELECT user_id, ts * 1000 FROM logins UNION ALL SELECT user_id, ts FROM apps),
users AS (SELECT user_id, min(ms) AS first_ms, max(ms) AS last_ms FROM seen GROUP BY user_id),
views AS (SELECT user_id, count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS purchases FROM shop GROUP BY user_id),
items AS (SELECT user_id, item_id FROM shop WHERE behavior = 'pv'
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) = 1),
clicks AS (SELECT user_id, count(*) AS n FROM ads GROUP BY user_id),
fails AS (SELECT user_id, count(*) AS n FROM logins WHERE event_type = 'fail' GROUP BY user_id),
installs AS (SELECT user_id, channel FROM apps WHERE behavior = 'install'
             QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) = 1)
SELECT u.user_id, make_timestamp(first_ms * 1000) AS first_seen, make_timestamp(last_ms * 1000) AS last_seen,
       coalesce(v.views, 0) AS views, coalesce(v.purchases, 0) AS purchases, i.item_id AS last_item,
       coalesce(c.n, 0) AS ad_clicks, coalesce(f.n, 0) AS failed_logins, s.channel
FROM users u LEFT JOIN views v USING (user_id) LEFT JOIN items i USING (user_id) LEFT JOIN clicks c USING (user_id)
LEFT JOIN fails f USING (user_id) LEFT JOIN installs s USING (user_id)"""
