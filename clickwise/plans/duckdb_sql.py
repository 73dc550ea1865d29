"""DuckDB SQL stating what the jobs return, used to test them.

Each ``*_SQL`` constant is a complete query over views named after the
input tables (``page_events``, ``click_export``, ``catalog_items``,
``item_embeddings``, ``stop_words``). They restate the job definitions
independently of Spark: window functions and plain aggregates where the
jobs use distributed numbering, blocked kernels or sketches.
"""

CLEAN_EVENTS = """
clicks AS (
  SELECT
    make_timestamp(event_timestamp) AS EventTimestamp,
    nullif(to_base64(hashed_user_pseudo_id), '') AS UserId,
    event_params, geo, device
  FROM page_events
  WHERE event_name = 'page_click_op' AND hashed_user_pseudo_id IS NOT NULL
),
param_text AS (
  SELECT *,
    list_transform(['label', 'engagement_time_msec', 'page_title', 'page_location', 'page_referrer'],
      lambda k: CASE WHEN len(list_filter(event_params, lambda p: p.key = k)) = 0 THEN NULL ELSE
        coalesce(list_filter(event_params, lambda p: p.key = k)[1].value.string_value,
                 CAST(list_filter(event_params, lambda p: p.key = k)[1].value.int_value AS VARCHAR),
                 CAST(list_filter(event_params, lambda p: p.key = k)[1].value.float_value AS VARCHAR),
                 CAST(list_filter(event_params, lambda p: p.key = k)[1].value.double_value AS VARCHAR),
                 '') END) AS t
  FROM clicks
),
clean AS (
  SELECT DISTINCT
    EventTimestamp, UserId,
    nullif(t[1], '') AS ContentItemId,
    TRY_CAST(nullif(t[2], '') AS DOUBLE) AS EngagementTimeMsec,
    nullif(t[3], '') AS PageTitle, nullif(t[4], '') AS PageLocation, nullif(t[5], '') AS PageReferrer,
    nullif(geo.city, '') AS City, nullif(geo.region, '') AS Region, nullif(geo.country, '') AS Country,
    nullif(device.language, '') AS DeviceLang, nullif(device.operating_system, '') AS DeviceOS
  FROM param_text
)"""

DICTIONARIES = CLEAN_EVENTS + """,
codes AS (
  SELECT kind, value, dense_rank() OVER (PARTITION BY kind ORDER BY value) - 1 AS code
  FROM (SELECT DISTINCT 'user' AS kind, UserId AS value FROM clean WHERE UserId IS NOT NULL
        UNION SELECT DISTINCT 'item', ContentItemId FROM clean WHERE ContentItemId IS NOT NULL)
)"""

FEATURES = DICTIONARIES + """,
derived AS (
  SELECT u.code AS uid, coalesce(i.code, -1) AS cid, c.EventTimestamp,
         CAST(c.EventTimestamp AS DATE) AS Date, c.EngagementTimeMsec, c.Region, c.Country,
         coalesce(nullif(split_part(c.DeviceLang, '-', 1), ''), 'unknown') AS DeviceLang, c.DeviceOS,
         coalesce(nullif(regexp_extract(c.PageReferrer, 'www\\.[^.]+'), ''), 'unknown') AS PageReferrerDomain
  FROM clean c
  JOIN codes u ON u.kind = 'user' AND u.value = c.UserId
  LEFT JOIN codes i ON i.kind = 'item' AND i.value = c.ContentItemId
),
kept AS (
  SELECT col, value FROM (
    SELECT col, value, row_number() OVER (PARTITION BY col ORDER BY n DESC, value) AS r, lim FROM (
      SELECT 'PageReferrerDomain' AS col, PageReferrerDomain AS value, count(*) AS n, 10 AS lim FROM derived
        WHERE PageReferrerDomain IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'DeviceLang', DeviceLang, count(*), 10 FROM derived WHERE DeviceLang IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'Region', Region, count(*), 30 FROM derived WHERE Region IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'Country', Country, count(*), 30 FROM derived WHERE Country IS NOT NULL GROUP BY 2))
  WHERE r <= lim
),
features AS (
  SELECT uid, cid, EventTimestamp, Date, EngagementTimeMsec,
    CASE WHEN Region IN (SELECT value FROM kept WHERE col = 'Region') THEN Region ELSE 'other' END AS Region,
    CASE WHEN Country IN (SELECT value FROM kept WHERE col = 'Country') THEN Country ELSE 'other' END AS Country,
    CASE WHEN DeviceLang IN (SELECT value FROM kept WHERE col = 'DeviceLang') THEN DeviceLang ELSE 'other' END
      AS DeviceLang,
    DeviceOS,
    CASE WHEN PageReferrerDomain IN (SELECT value FROM kept WHERE col = 'PageReferrerDomain')
      THEN PageReferrerDomain ELSE 'other' END AS PageReferrerDomain
  FROM derived
)"""

GROUPS = FEATURES + """,
groups0 AS (
  SELECT uid, cid, Date, ln(1 + coalesce(sum(EngagementTimeMsec), 0)) AS x,
    arg_min(Region, (EventTimestamp, Region)) FILTER (WHERE Region IS NOT NULL) AS Region,
    arg_min(Country, (EventTimestamp, Country)) FILTER (WHERE Country IS NOT NULL) AS Country,
    arg_min(DeviceLang, (EventTimestamp, DeviceLang)) FILTER (WHERE DeviceLang IS NOT NULL) AS DeviceLang,
    arg_min(DeviceOS, (EventTimestamp, DeviceOS)) FILTER (WHERE DeviceOS IS NOT NULL) AS DeviceOS,
    arg_min(PageReferrerDomain, (EventTimestamp, PageReferrerDomain))
      FILTER (WHERE PageReferrerDomain IS NOT NULL) AS PageReferrerDomain
  FROM features GROUP BY uid, cid, Date
),
groups1 AS (SELECT * FROM groups0 WHERE uid IN (SELECT uid FROM groups0 GROUP BY uid HAVING count(*) >= 2)),
groups2 AS (SELECT * FROM groups1 WHERE cid IN (SELECT cid FROM groups1 GROUP BY cid HAVING count(*) >= 2)),
bounds AS (SELECT min(x) AS lo, max(x) AS hi FROM groups2),
scaled AS (
  SELECT CAST(uid AS VARCHAR) || '_' || CAST(cid AS VARCHAR) || '_' || strftime(Date, '%Y-%m-%d') AS eid,
         g.*, CASE WHEN hi > lo THEN (x - lo) / (hi - lo) ELSE 0.0 END AS scaled_x
  FROM groups2 g, bounds
)"""

INTERACTIONS = GROUPS + """,
interactions AS (
  SELECT eid, uid, cid, Date, scaled_x AS engagement_time, 1 AS click FROM scaled
)"""

SPLIT = INTERACTIONS + """,
lookups AS (
  SELECT eid, uid, cid, Date,
    CASE WHEN row_number() OVER (ORDER BY md5('42:' || eid), eid) <= 50000 THEN 'test' ELSE 'dev' END AS split
  FROM interactions
)"""

REQUESTS_CTE = """
requests AS (
  SELECT eid, uid, cid, Date,
    coalesce(list(cid) OVER (PARTITION BY uid ORDER BY Date, cid
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []) AS prev_resp,
    list(cid) OVER (PARTITION BY uid ORDER BY Date, cid
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS future_resp
  FROM lookups WHERE split = 'test'
)"""

REQUESTS = SPLIT + "," + REQUESTS_CTE

CATALOG_CTES = """
latest AS (
  SELECT * FROM catalog_items
  QUALIFY row_number() OVER (PARTITION BY ItemId ORDER BY Exported DESC, Heading DESC) = 1
),
items AS (
  SELECT d.code AS cid, l.ItemId, l.ItemName, l.TemplateName, l.Category, l.Subject, l.Heading, l.Teaser,
         l.Text, l.Created, l.Expires, l.Exported
  FROM latest l JOIN codes d ON d.kind = 'item' AND d.value = l.ItemId
)"""

CATALOG = DICTIONARIES + "," + CATALOG_CTES

ONE_HOT_CTES = """
item_levels AS (
  SELECT cid, 0 AS ci, 'TemplateName' AS col, TemplateName AS value FROM items WHERE TemplateName IS NOT NULL
  UNION ALL SELECT cid, 1, 'Category', Category FROM items WHERE Category IS NOT NULL
  UNION ALL SELECT cid, 2, 'Subject', Subject FROM items WHERE Subject IS NOT NULL
),
levels AS (
  SELECT ci, col, value, row_number() OVER (ORDER BY ci, value) - 1 AS idx
  FROM (SELECT DISTINCT ci, col, value FROM item_levels) l
  WHERE value <> (SELECT min(value) FROM item_levels m WHERE m.ci = l.ci)
),
feature_names AS (SELECT list(col || '_' || value ORDER BY idx) AS features, count(*) AS n FROM levels),
one_hot AS (
  SELECT i.cid, f.features,
    list_transform(range(f.n), lambda j: CASE WHEN list_contains(coalesce(h.held, []), j) THEN 1.0 ELSE 0.0 END)
      AS vector
  FROM items i CROSS JOIN feature_names f
  LEFT JOIN (SELECT cid, list(idx) AS held FROM item_levels JOIN levels USING (ci, col, value) GROUP BY cid) h
    USING (cid)
),
vecs AS (SELECT cid, vector FROM one_hot)"""

ONE_HOT = CATALOG + "," + ONE_HOT_CTES

EMBEDDING_CTES = """
valid AS (
  SELECT * FROM item_embeddings
  WHERE vector IS NOT NULL AND NOT list_bool_or(list_transform(vector, lambda x: x IS NULL))
),
common_len AS (SELECT len(vector) AS l FROM valid GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
best AS (
  SELECT * FROM valid WHERE len(vector) = (SELECT l FROM common_len)
  QUALIFY row_number() OVER (PARTITION BY ItemId ORDER BY embedded_at DESC, model DESC) = 1
),
item_vecs AS (
  SELECT i.cid, b.model, CAST(b.vector AS DOUBLE[]) AS vector FROM best b JOIN items i USING (ItemId)
),
vecs AS (SELECT cid, vector FROM item_vecs)"""

SCORING_CTES = """
seen AS (
  SELECT DISTINCT r.eid, s.cid FROM requests r, unnest(r.prev_resp) AS s(cid)
  WHERE s.cid IN (SELECT cid FROM vecs)
),
profile_parts AS (
  SELECT eid, idx, avg(v) AS v FROM (
    SELECT s.eid, generate_subscripts(vecs.vector, 1) AS idx, unnest(vecs.vector) AS v
    FROM seen s JOIN vecs USING (cid))
  GROUP BY eid, idx
),
width AS (SELECT max(len(vector)) AS w FROM vecs),
profiles AS (
  SELECT r.eid, r.prev_resp,
    coalesce((SELECT list(v ORDER BY idx) FROM profile_parts p WHERE p.eid = r.eid),
             list_transform(range((SELECT w FROM width)), lambda j: 0.0)) AS profile
  FROM requests r
),
scores AS (
  SELECT p.eid, v.cid,
    CASE WHEN list_contains(p.prev_resp, v.cid) THEN -10.0
         WHEN list_dot_product(p.profile, p.profile) = 0 OR list_dot_product(v.vector, v.vector) = 0 THEN 0.0
         ELSE round(list_dot_product(p.profile, v.vector)
                    / sqrt(list_dot_product(p.profile, p.profile) * list_dot_product(v.vector, v.vector)), 9)
    END AS score
  FROM profiles p CROSS JOIN vecs v
),
recs AS (
  SELECT eid, cid, score, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY eid ORDER BY score DESC, cid) AS rank FROM scores)
  WHERE rank <= 200
)"""

METRIC_CTES = """
lists AS (SELECT eid, list(cid ORDER BY rank) AS ids FROM recs GROUP BY eid),
joined AS (
  SELECT r.eid, len(r.prev_resp) > 0 AS warm, r.future_resp, l.ids
  FROM requests r JOIN lists l USING (eid)
),
per_request AS (
  SELECT eid, warm, CAST(k AS INTEGER) AS k, CAST(len(future_resp) AS INTEGER) AS future_len,
    list_filter(list_transform(future_resp, lambda f: coalesce(list_position(ids, f), 0)),
                lambda p: p > 0 AND p <= k) AS hits
  FROM joined, (SELECT unnest([10, 20, 50, 100, 200]) AS k)
),
request_metrics AS (
  SELECT eid, k, CAST(len(hits) AS BIGINT) AS num_correct,
    CASE WHEN len(hits) > 0 THEN list_avg(hits) END AS avg_position,
    CASE WHEN len(hits) > 0 THEN list_avg(list_transform(hits, lambda p: 1.0 / p)) ELSE 0.0 END AS rr,
    future_len, warm
  FROM per_request
),
segmented AS (
  SELECT 'all' AS segment, * FROM request_metrics
  UNION ALL SELECT 'warm', * FROM request_metrics WHERE warm
),
quality AS (
  SELECT segment, k, count(*) AS requests, sum(num_correct) AS hits, sum(future_len) AS future,
         avg(rr) AS mrr, avg(rr / future_len) AS map, avg(CASE WHEN num_correct > 0 THEN 1.0 ELSE 0.0 END)
         AS hit_rate
  FROM segmented GROUP BY segment, k
),
best_rank AS (
  SELECT segment, cid, min(rank) AS best FROM (
    SELECT 'all' AS segment, recs.* FROM recs WHERE eid IN (SELECT eid FROM joined)
    UNION ALL SELECT 'warm', recs.* FROM recs WHERE eid IN (SELECT eid FROM joined WHERE warm))
  GROUP BY segment, cid
),
coverage AS (
  SELECT segment, k, count(*) FILTER (WHERE best <= k) / count(*) AS coverage
  FROM best_rank, (SELECT unnest([10, 20, 50, 100, 200]) AS k) GROUP BY segment, k
)"""


def _report(model: str) -> str:
    return f"""
SELECT '{model}' AS model, q.segment, CAST(q.k AS INTEGER) AS k, q.requests,
       hits / (requests * q.k) AS precision, CASE WHEN future > 0 THEN hits / future END AS recall,
       mrr, map, hit_rate, c.coverage
FROM quality q LEFT JOIN coverage c ON c.segment = q.segment AND c.k = q.k"""


CONTENT_ONEHOT = "WITH " + REQUESTS + "," + CATALOG_CTES + "," + ONE_HOT_CTES + "," + SCORING_CTES
CONTENT_EMBEDDING = "WITH " + REQUESTS + "," + CATALOG_CTES + "," + EMBEDDING_CTES + "," + SCORING_CTES

CLEAN_CLICK_EVENTS_SQL = "WITH " + CLEAN_EVENTS + "\nSELECT * FROM clean"
ENCODE_IDS_SQL = "WITH " + DICTIONARIES + "\nSELECT kind, value, code FROM codes"
EVENT_FEATURES_SQL = "WITH " + FEATURES + "\nSELECT * FROM features"
DAILY_INTERACTIONS_SQL = "WITH " + INTERACTIONS + "\nSELECT * FROM interactions"
INTERACTION_CONTEXT_SQL = "WITH " + GROUPS + """
SELECT eid, uid, cid, Date, scaled_x AS EngagementTimeMsec, Region, Country, DeviceLang, DeviceOS,
       PageReferrerDomain FROM scaled"""
HOLDOUT_SPLIT_SQL = "WITH " + SPLIT + "\nSELECT * FROM lookups"
BUILD_REQUESTS_SQL = "WITH " + REQUESTS + "\nSELECT * FROM requests"
WARM_REQUESTS_SQL = "WITH " + REQUESTS + "\nSELECT * FROM requests WHERE len(prev_resp) > 0"
SLICE_REQUESTS_SQL = "WITH " + REQUESTS + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY uid, Date, cid, eid) AS position, eid, uid, Date FROM requests)
WHERE position BETWEEN 1 AND 5000"""
CATALOG_WITH_IDS_SQL = "WITH " + CATALOG + "\nSELECT * FROM items"
ITEM_ONE_HOT_SQL = "WITH " + ONE_HOT + "\nSELECT cid, features, vector FROM one_hot"
BUCKET_RARE_SQL = "WITH " + CLEAN_EVENTS + """,
top AS (SELECT Country AS value FROM clean WHERE Country IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 30)
SELECT Country AS value, CASE WHEN Country IN (SELECT value FROM top) THEN Country ELSE 'other' END AS bucketed,
       count(*) AS rows
FROM clean GROUP BY Country"""
ENGAGEMENT_HISTOGRAM_SQL = "WITH " + INTERACTIONS + """,
b AS (SELECT min(engagement_time) AS lo, max(engagement_time) AS hi FROM interactions),
binned AS (
  SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((engagement_time - lo) / ((hi - lo) / 100.0)), 99) END AS bin
  FROM interactions, b)
SELECT CAST(r.bin AS INTEGER) AS bin, lo + r.bin * ((hi - lo) / 100.0) AS lower,
       CASE WHEN r.bin = 99 THEN hi ELSE lo + (r.bin + 1) * ((hi - lo) / 100.0) END AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = r.bin) AS rows
FROM (SELECT range AS bin FROM range(100)) r, b"""
SEEN_MATRIX_SQL = "WITH " + REQUESTS + "," + CATALOG_CTES + """
SELECT DISTINCT r.eid, s.cid FROM requests r, unnest(r.prev_resp) AS s(cid)
WHERE s.cid IN (SELECT cid FROM items)"""

ITEM_VECTORS_SQL = "WITH " + CATALOG + "," + EMBEDDING_CTES + "\nSELECT * FROM item_vecs"
ONEHOT_RECOMMEND_SQL = CONTENT_ONEHOT + "\nSELECT * FROM recs"
EMBEDDING_RECOMMEND_SQL = CONTENT_EMBEDDING + "\nSELECT * FROM recs"
COLLECT_RECOMMENDATIONS_SQL = CONTENT_ONEHOT + """
SELECT eid, list(cid ORDER BY rank) AS recommended_ids, list(score ORDER BY rank) AS scores FROM recs GROUP BY eid"""
REQUEST_METRICS_SQL = CONTENT_ONEHOT + "," + METRIC_CTES + """
SELECT eid, k, num_correct, avg_position, rr, future_len FROM request_metrics"""
ONEHOT_REPORT_SQL = CONTENT_ONEHOT + "," + METRIC_CTES + _report("onehot")
EMBEDDING_REPORT_SQL = CONTENT_EMBEDDING + "," + METRIC_CTES + _report("embedding")
TARGET_POSITION_SQL = CONTENT_ONEHOT + """
SELECT r.eid, CAST(list_position(l.ids, r.cid) - 1 AS INTEGER) AS position
FROM requests r JOIN (SELECT eid, list(cid ORDER BY rank) AS ids FROM recs GROUP BY eid) l USING (eid)"""
POSITION_MASS_SQL = CONTENT_ONEHOT + """,
positions AS (
  SELECT list_position(l.ids, r.cid) - 1 AS position
  FROM requests r JOIN (SELECT eid, list(cid ORDER BY rank) AS ids FROM recs GROUP BY eid) l USING (eid)),
counts AS (
  SELECT position, count(*) AS c, row_number() OVER (ORDER BY count(*) DESC, position) AS r
  FROM positions WHERE position IS NOT NULL GROUP BY position)
SELECT CAST(n AS INTEGER) AS n, CAST(coalesce(sum(c), 0) AS BIGINT) AS mass, avg(position) AS pos,
       CASE WHEN avg(position) <> 0 THEN sum(c) / avg(position) END AS ratio
FROM (SELECT unnest([10, 20, 50]) AS n) LEFT JOIN counts ON r <= n GROUP BY n"""
ITEM_NEIGHBOURS_SQL = "WITH " + CATALOG + "," + EMBEDDING_CTES + """,
sims AS (
  SELECT a.cid AS cid, b.cid AS neighbour,
    CASE WHEN list_dot_product(a.vector, a.vector) = 0 OR list_dot_product(b.vector, b.vector) = 0 THEN 0.0
         ELSE round(list_dot_product(a.vector, b.vector)
                    / sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 9) END
      AS similarity
  FROM vecs a CROSS JOIN vecs b)
SELECT cid, neighbour, similarity, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY similarity DESC, neighbour) AS rank FROM sims)
WHERE rank <= 10"""
HEAVY_HITTER_ITEMS_SQL = "WITH " + CLEAN_EVENTS + """
SELECT Date, ContentItemId, clicks FROM (
  SELECT CAST(EventTimestamp AS DATE) AS Date, ContentItemId, count(*) AS clicks,
         row_number() OVER (PARTITION BY CAST(EventTimestamp AS DATE) ORDER BY count(*) DESC, ContentItemId) AS r
  FROM clean WHERE ContentItemId IS NOT NULL GROUP BY 1, 2)
WHERE r <= 20"""
PARSED_CLICK_EXPORT = """
parsed AS (
  SELECT
    CASE WHEN regexp_matches(EventTimestamp,
      '^(\\d{4}-\\d{2}-\\d{2})[ T](\\d{2}:\\d{2}:\\d{2}(?:\\.\\d{1,6})?)(?: ?UTC|Z|[+-]\\d{2}:?\\d{2})?$')
      THEN TRY_CAST(regexp_extract(EventTimestamp, '^(\\d{4}-\\d{2}-\\d{2})', 1) || ' ' ||
                    regexp_extract(EventTimestamp, '[ T](\\d{2}:\\d{2}:\\d{2}(?:\\.\\d{1,6})?)', 1)
                    AS TIMESTAMP) END AS ts,
    *
  FROM click_export
)"""
LOAD_CLICK_EXPORT_SQL = "WITH " + PARSED_CLICK_EXPORT + """
SELECT ts AS EventTimestamp, CAST(ts AS DATE) AS Date, nullif(UserId, '') AS UserId,
       nullif(ContentItemId, '') AS ContentItemId, EngagementTimeMsec, nullif(PageTitle, '') AS PageTitle,
       nullif(PageLocation, '') AS PageLocation, nullif(PageReferrer, '') AS PageReferrer,
       nullif(City, '') AS City, nullif(Region, '') AS Region, nullif(Country, '') AS Country,
       nullif(DeviceLang, '') AS DeviceLang, nullif(DeviceOS, '') AS DeviceOS, ts IS NOT NULL AS valid
FROM parsed"""
DEDUP_CLICK_EXPORT_SQL = "WITH " + PARSED_CLICK_EXPORT + """
SELECT DISTINCT nullif(UserId, '') AS UserId, nullif(ContentItemId, '') AS ContentItemId, ts AS EventTimestamp
FROM parsed WHERE ts IS NOT NULL"""
EVENT_PARAMS_SQL = """
WITH numbered AS (SELECT row_number() OVER () - 1 AS row_number, event_params FROM page_events),
keys AS (SELECT unnest(['label', 'engagement_time_msec', 'page_title', 'page_location', 'page_referrer']) AS key)
SELECT row_number, key,
  CASE WHEN len(list_filter(event_params, lambda p: p.key = key)) = 0 THEN NULL ELSE
    coalesce(list_filter(event_params, lambda p: p.key = key)[1].value.string_value,
             CAST(list_filter(event_params, lambda p: p.key = key)[1].value.int_value AS VARCHAR),
             CAST(list_filter(event_params, lambda p: p.key = key)[1].value.float_value AS VARCHAR),
             CAST(list_filter(event_params, lambda p: p.key = key)[1].value.double_value AS VARCHAR),
             '') END AS value
FROM numbered, keys"""
USER_VECTOR_CTES = """
firsts AS (
  SELECT uid,
    arg_min(Region, eid) FILTER (WHERE Region IS NOT NULL) AS Region,
    arg_min(Country, eid) FILTER (WHERE Country IS NOT NULL) AS Country,
    arg_min(DeviceLang, eid) FILTER (WHERE DeviceLang IS NOT NULL) AS DeviceLang,
    arg_min(DeviceOS, eid) FILTER (WHERE DeviceOS IS NOT NULL) AS DeviceOS,
    arg_min(PageReferrerDomain, eid) FILTER (WHERE PageReferrerDomain IS NOT NULL) AS PageReferrerDomain
  FROM scaled GROUP BY uid
),
held AS (
  SELECT uid, 0 AS ci, 'Region' AS col, Region AS value FROM firsts WHERE Region IS NOT NULL
  UNION ALL SELECT uid, 1, 'Country', Country FROM firsts WHERE Country IS NOT NULL
  UNION ALL SELECT uid, 2, 'DeviceLang', DeviceLang FROM firsts WHERE DeviceLang IS NOT NULL
  UNION ALL SELECT uid, 3, 'DeviceOS', DeviceOS FROM firsts WHERE DeviceOS IS NOT NULL
  UNION ALL SELECT uid, 4, 'PageReferrerDomain', PageReferrerDomain FROM firsts WHERE PageReferrerDomain IS NOT NULL
),
levels AS (
  SELECT ci, col, value, row_number() OVER (ORDER BY ci, value) - 1 AS idx FROM (SELECT DISTINCT ci, col, value FROM held)
),
names AS (SELECT list(col || '_' || value ORDER BY idx) AS features, count(*) AS n FROM levels),
user_vecs AS (
SELECT f.uid, names.features,
  list_transform(range(names.n), lambda j: CASE WHEN list_contains(coalesce(h.ids, []), j) THEN 1.0 ELSE 0.0 END)
    AS vector
FROM firsts f CROSS JOIN names
LEFT JOIN (SELECT uid, list(idx) AS ids FROM held JOIN levels USING (ci, col, value) GROUP BY uid) h USING (uid)
)"""

USER_CONTEXT_VECTORS_SQL = "WITH " + GROUPS + "," + USER_VECTOR_CTES + "\nSELECT * FROM user_vecs"


EVENT_HISTORY_SQL = "WITH " + PARSED_CLICK_EXPORT + """,
dedup AS (
  SELECT DISTINCT nullif(UserId, '') AS UserId, nullif(ContentItemId, '') AS ContentItemId, ts AS EventTimestamp
  FROM parsed WHERE ts IS NOT NULL)
SELECT concat_ws('_', UserId, ContentItemId, CAST(EventTimestamp AS VARCHAR)) AS RecId, UserId,
  list_filter(coalesce(list(ContentItemId) OVER (
    PARTITION BY UserId ORDER BY EventTimestamp, ContentItemId NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []), lambda x: x IS NOT NULL) AS items
FROM dedup"""

LOAD_STOP_WORDS_SQL = "SELECT DISTINCT word FROM stop_words WHERE word <> ''"

CATALOG_UPSERT_SQL = """
SELECT ItemId, Heading, Category, Exported FROM catalog_items
QUALIFY row_number() OVER (PARTITION BY ItemId ORDER BY Exported DESC, Heading DESC) = 1"""

STREAM_CLEAN_EVENTS_SQL = "WITH " + CLEAN_EVENTS + """
SELECT EventTimestamp, UserId, ContentItemId, EngagementTimeMsec FROM clean"""

STREAM_DAILY_ENGAGEMENT_SQL = "WITH " + CLEAN_EVENTS + """
SELECT UserId, ContentItemId, CAST(EventTimestamp AS DATE) AS Date, count(*) AS clicks,
       coalesce(sum(EngagementTimeMsec), 0.0) AS engagement_ms
FROM clean GROUP BY UserId, ContentItemId, CAST(EventTimestamp AS DATE)"""

REQUESTS_ROUNDTRIP_SQL = BUILD_REQUESTS_SQL

NORMALIZE_VECTORS_SQL = "WITH " + CATALOG + "," + EMBEDDING_CTES + """
SELECT cid, CASE WHEN list_dot_product(vector, vector) > 0
                 THEN list_transform(vector, lambda x: x / sqrt(list_dot_product(vector, vector)))
                 ELSE list_transform(vector, lambda x: 0.0) END AS vector
FROM item_vecs"""

ITEM_SIMILARITY_SQL = "WITH " + CATALOG + "," + EMBEDDING_CTES + """
SELECT a.cid AS cid_a, b.cid AS cid_b,
  CASE WHEN list_dot_product(a.vector, a.vector) = 0 OR list_dot_product(b.vector, b.vector) = 0 THEN 0.0
       ELSE round(list_dot_product(a.vector, b.vector)
            / sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 9) END AS similarity
FROM vecs a CROSS JOIN vecs b"""

MEAN_PROFILE_SQL = CONTENT_EMBEDDING + "\nSELECT eid, profile FROM profiles"

PREPARE_MODEL_TABLES_SQL = "WITH " + REQUESTS + """
SELECT 'clean_click_events' AS table_name, count(*) AS rows FROM clean
UNION ALL SELECT 'encode_ids', count(*) FROM codes
UNION ALL SELECT 'event_features', count(*) FROM features
UNION ALL SELECT 'daily_interactions', count(*) FROM interactions
UNION ALL SELECT 'interaction_context', count(*) FROM scaled
UNION ALL SELECT 'user_context_vectors', count(DISTINCT uid) FROM scaled
UNION ALL SELECT 'holdout_split', count(*) FROM lookups
UNION ALL SELECT 'build_requests', count(*) FROM requests"""

EXPORT_VALIDATION_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS rn, * FROM page_events),
texts AS (
  SELECT rn, event_name, hashed_user_pseudo_id,
    make_timestamp(event_timestamp) AS EventTimestamp,
    nullif(to_base64(hashed_user_pseudo_id), '') AS UserId,
    list_transform(['label', 'engagement_time_msec', 'page_title', 'page_location', 'page_referrer'],
      lambda k: CASE WHEN len(list_filter(event_params, lambda p: p.key = k)) = 0 THEN NULL ELSE
        coalesce(list_filter(event_params, lambda p: p.key = k)[1].value.string_value,
                 CAST(list_filter(event_params, lambda p: p.key = k)[1].value.int_value AS VARCHAR),
                 CAST(list_filter(event_params, lambda p: p.key = k)[1].value.float_value AS VARCHAR),
                 CAST(list_filter(event_params, lambda p: p.key = k)[1].value.double_value AS VARCHAR),
                 '') END) AS t,
    len(list_transform(event_params, lambda p: p.key))
      <> len(list_distinct(list_transform(event_params, lambda p: p.key))) AS repeated_key,
    geo, device
  FROM numbered
),
rows AS (
  SELECT rn, event_name, hashed_user_pseudo_id, EventTimestamp, UserId,
    nullif(t[1], '') AS ContentItemId, t[2] AS engagement_text,
    TRY_CAST(nullif(t[2], '') AS DOUBLE) AS EngagementTimeMsec,
    nullif(t[3], '') AS PageTitle, nullif(t[4], '') AS PageLocation, nullif(t[5], '') AS PageReferrer,
    nullif(geo.city, '') AS City, nullif(geo.region, '') AS Region, nullif(geo.country, '') AS Country,
    nullif(device.language, '') AS DeviceLang, nullif(device.operating_system, '') AS DeviceOS, repeated_key
  FROM texts
),
clicks AS (
  SELECT *, row_number() OVER (PARTITION BY EventTimestamp, UserId, ContentItemId, EngagementTimeMsec,
    PageTitle, PageLocation, PageReferrer, City, Region, Country, DeviceLang, DeviceOS ORDER BY rn) AS copy
  FROM rows WHERE event_name = 'page_click_op' AND hashed_user_pseudo_id IS NOT NULL
),
classified AS (
  SELECT CASE WHEN copy > 1 THEN 'duplicate' ELSE 'kept' END AS reason, ContentItemId, engagement_text,
         EngagementTimeMsec, repeated_key FROM clicks
  UNION ALL
  SELECT CASE WHEN event_name IS DISTINCT FROM 'page_click_op' THEN 'other_event' ELSE 'no_user' END,
         NULL, NULL, NULL, false
  FROM rows WHERE NOT (event_name = 'page_click_op' AND hashed_user_pseudo_id IS NOT NULL)
     OR event_name IS NULL
)
SELECT 'other_event' AS reason, count(*) FILTER (WHERE reason = 'other_event') AS rows FROM classified
UNION ALL SELECT 'no_user', count(*) FILTER (WHERE reason = 'no_user') FROM classified
UNION ALL SELECT 'duplicate', count(*) FILTER (WHERE reason = 'duplicate') FROM classified
UNION ALL SELECT 'kept', count(*) FILTER (WHERE reason = 'kept') FROM classified
UNION ALL SELECT 'no_item', count(*) FILTER (WHERE reason = 'kept' AND ContentItemId IS NULL) FROM classified
UNION ALL SELECT 'bad_engagement', count(*) FILTER (WHERE reason = 'kept' AND engagement_text IS NOT NULL
  AND engagement_text <> '' AND EngagementTimeMsec IS NULL) FROM classified
UNION ALL SELECT 'repeated_key', count(*) FILTER (WHERE reason = 'kept' AND repeated_key) FROM classified"""

CLICK_EXPORT_CLEAN = PARSED_CLICK_EXPORT + """,
clean AS (
  SELECT DISTINCT ts AS EventTimestamp, nullif(UserId, '') AS UserId, nullif(ContentItemId, '') AS ContentItemId,
    EngagementTimeMsec, nullif(PageTitle, '') AS PageTitle, nullif(PageLocation, '') AS PageLocation,
    nullif(PageReferrer, '') AS PageReferrer, nullif(City, '') AS City, nullif(Region, '') AS Region,
    nullif(Country, '') AS Country, nullif(DeviceLang, '') AS DeviceLang, nullif(DeviceOS, '') AS DeviceOS
  FROM parsed WHERE ts IS NOT NULL
)"""

CLICK_EXPORT_INTERACTIONS_SQL = ("WITH " + CLICK_EXPORT_CLEAN + INTERACTIONS[len(CLEAN_EVENTS):]
                                 + "\nSELECT * FROM interactions")

TRAIN_VALIDATION_CTES = """
dev AS (SELECT * FROM lookups WHERE split = 'dev'),
train_validation AS (
  SELECT eid, uid, cid, CASE WHEN r <= 80100 THEN 'train' ELSE 'validation' END AS set
  FROM (SELECT *, row_number() OVER (ORDER BY md5('42:' || eid), eid) AS r FROM dev)
  WHERE r <= 80100 + 20100
)"""

TRAIN_VALIDATION_SPLIT_SQL = "WITH " + SPLIT + "," + TRAIN_VALIDATION_CTES + """
SELECT * FROM train_validation"""

RATING_CTES = """
ratings AS (
  SELECT uid, cid, avg(engagement_time) AS rating FROM interactions
  WHERE eid IN (SELECT eid FROM lookups WHERE split = 'dev') GROUP BY uid, cid
)"""

RATING_MATRIX_SQL = "WITH " + SPLIT + "," + RATING_CTES + "\nSELECT * FROM ratings"

NEGATIVE_CTES = """
train_rows AS (SELECT eid, uid, cid FROM train_validation WHERE set = 'train'),
neg_users AS (SELECT uid, row_number() OVER (ORDER BY uid) - 1 AS ui FROM (SELECT DISTINCT uid FROM train_rows)),
neg_items AS (SELECT cid, row_number() OVER (ORDER BY cid) - 1 AS ci FROM (SELECT DISTINCT cid FROM items)),
draws AS (
  SELECT range AS draw_id,
    ('0x' || substr(md5('42:u:' || range), 1, 15))::BIGINT % nullif((SELECT count(*) FROM neg_users), 0) AS ui,
    ('0x' || substr(md5('42:c:' || range), 1, 15))::BIGINT % nullif((SELECT count(*) FROM neg_items), 0) AS ci
  FROM range(0, 20 * (SELECT count(*) FROM train_rows) + 1000)
),
accepted AS (
  SELECT d.draw_id, u.uid, i.cid FROM draws d JOIN neg_users u USING (ui) JOIN neg_items i USING (ci)
  WHERE (u.uid, i.cid) NOT IN (SELECT uid, cid FROM train_rows)
),
negatives AS (
  SELECT CAST(uid AS VARCHAR) || '_' || CAST(cid AS VARCHAR) || '_nad' AS eid, uid, cid, 0 AS label, draw_id
  FROM accepted ORDER BY draw_id LIMIT (SELECT count(*) FROM train_rows)
)"""

NEGATIVE_CHAIN = ("WITH " + SPLIT + "," + CATALOG_CTES + "," + TRAIN_VALIDATION_CTES + ","
                  + NEGATIVE_CTES)

NEGATIVE_SAMPLES_SQL = NEGATIVE_CHAIN + "\nSELECT * FROM negatives"

PAIR_CTES = """
pairs AS (
  SELECT p.eid, p.uid, p.cid, u.vector AS user_vector, v.vector AS item_vector,
         coalesce(CAST(i.click AS DOUBLE), 0.0) AS label
  FROM (SELECT eid, uid, cid FROM train_rows UNION ALL SELECT eid, uid, cid FROM negatives) p
  LEFT JOIN user_vecs u USING (uid)
  LEFT JOIN item_vecs v USING (cid)
  LEFT JOIN interactions i USING (eid)
)"""

PAIR_CHAIN = (NEGATIVE_CHAIN + "," + EMBEDDING_CTES + "," + USER_VECTOR_CTES + "," + PAIR_CTES)

TRAINING_PAIRS_SQL = PAIR_CHAIN + "\nSELECT * FROM pairs"

TRAINING_SET_AUDIT_SQL = PAIR_CHAIN + """
SELECT label, count(*) AS rows, count(user_vector) AS with_user, count(item_vector) AS with_item
FROM pairs GROUP BY label"""

SHUFFLE_PAIRS_SQL = PAIR_CHAIN + """
SELECT row_number() OVER (ORDER BY md5('42:' || eid || ':' || CAST(label AS VARCHAR)), eid, uid, cid) - 1
         AS position, eid, uid, cid, label
FROM pairs"""

VECTOR_CACHE_SQL = "WITH " + ONE_HOT + "\nSELECT cid, vector FROM one_hot"

NEIGHBOUR_RECOMMEND_SQL = "WITH " + REQUESTS + "," + CATALOG_CTES + "," + EMBEDDING_CTES + """,
sims AS (
  SELECT a.cid AS cid, b.cid AS neighbour,
    CASE WHEN list_dot_product(a.vector, a.vector) = 0 OR list_dot_product(b.vector, b.vector) = 0 THEN 0.0
         ELSE round(list_dot_product(a.vector, b.vector)
                    / sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 9) END
      AS similarity
  FROM vecs a CROSS JOIN vecs b),
nbrs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY similarity DESC, neighbour) AS rank FROM sims)
  WHERE rank <= 10),
seeds AS (
  SELECT eid, prev_resp, unnest(prev_resp) AS src, generate_subscripts(prev_resp, 1) AS h FROM requests
),
numbered AS (
  SELECT s.eid, s.prev_resp, s.src, n.neighbour, n.similarity,
    CAST(row_number() OVER (PARTITION BY s.eid ORDER BY s.h, n.rank) AS INTEGER) AS source_rank
  FROM seeds s JOIN nbrs n ON n.cid = s.src
),
stacked AS (SELECT * FROM numbered WHERE NOT list_contains(prev_resp, neighbour)),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY eid ORDER BY similarity DESC, source_rank) AS o FROM stacked
)
SELECT eid, neighbour AS cid, similarity AS sim, src, source_rank FROM ordered
WHERE o <= 10
QUALIFY row_number() OVER (PARTITION BY eid, neighbour ORDER BY o DESC) = 1"""
