"""Common table expressions shared by the DuckDB queries."""

# Actions with the parsed timestamp ``t`` and parsed log date ``d``, each null if its source string is invalid.
TYPED_ACTIONS = """typed AS (
    SELECT *,
        CASE WHEN strftime(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = action_time
            AND length(action_time) = 19 AND action_time >= '0001'
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS t,
        CASE WHEN strftime(try_strptime(action_date, '%Y-%m-%d'), '%Y-%m-%d') = action_date
            AND length(action_date) = 10 AND action_date >= '0001'
            THEN try_strptime(action_date, '%Y-%m-%d')::DATE END AS d,
        CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids IS NOT NULL THEN 'order'
            WHEN pay_category_ids IS NOT NULL THEN 'pay' WHEN search_keyword IS NOT NULL THEN 'search' END AS kind,
        nullif(lower(trim(search_keyword, ' ')), '') AS keyword
    FROM user_visit_action
), timed_steps AS (
    SELECT * FROM typed WHERE session_id IS NOT NULL AND t IS NOT NULL
), steps AS (
    SELECT * FROM typed WHERE session_id IS NOT NULL AND action_time IS NOT NULL
)"""

IN_STANDARD_COHORT = """action_date BETWEEN '2024-01-05' AND '2024-01-25'
    AND user_id IN (SELECT user_id FROM user_info WHERE age BETWEEN 25 AND 50)"""

CATEGORY_EVENTS = f"""{TYPED_ACTIONS}, category_events AS (
    SELECT * FROM (
        SELECT *, unnest(string_split(CASE kind WHEN 'click' THEN click_category_id::VARCHAR
            WHEN 'order' THEN order_category_ids WHEN 'pay' THEN pay_category_ids END, ',')) AS category_id
        FROM typed
    ) WHERE category_id <> ''
)"""

CATEGORY_COUNTS = """category_id, count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count"""

CATEGORY_RANK_ORDER = (
    "ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id"
)

SESSION_ORDER = "PARTITION BY session_id ORDER BY action_time, page_id"

LOCATED_CLICKS = """located AS (
    SELECT area, city_name, click_product_id AS product_id, user_id
    FROM user_visit_action JOIN city_info USING (city_id) WHERE click_product_id <> -1
)"""

AD_CLICKS = """fields AS (
    SELECT *, string_split(line, ',') AS f FROM ads_log
), clicks AS (
    SELECT msg_id, batch_no, received_at, try_cast(f[1] AS BIGINT) AS ts, strftime(epoch_ms(ts), '%Y-%m-%d') AS day,
        f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id
    FROM fields WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]{1,13}') AND f[5] <> ''
)"""

# A user is banned in the batch in which they reach 100 clicks on the same ad in one day.
SCREENED_CLICKS = f"""{AD_CLICKS}, bans AS (
    SELECT user_id, min(batch_no) AS ban_batch FROM (
        SELECT * FROM clicks QUALIFY row_number() OVER (PARTITION BY user_id, day, ad_id ORDER BY batch_no) = 100
    ) GROUP BY user_id
), screened AS (
    SELECT *, coalesce(batch_no <= ban_batch, true) AS admitted FROM clicks LEFT JOIN bans USING (user_id)
)"""

# Builds a JSON ranking of the top three ads per day and area from ``ad_totals`` (day, area, ad_id, n).
AD_RANKINGS = """rankings AS (
    SELECT day, area, '[' || string_agg('{' || to_json(ad_id)::VARCHAR || ':' || n || '}', ',' ORDER BY n DESC, ad_id)
        || ']' AS top_ads
    FROM (SELECT * FROM ad_totals QUALIFY row_number() OVER (PARTITION BY day, area ORDER BY n DESC, ad_id) <= 3)
    GROUP BY day, area
)"""

# Stored tasks with their parsed condition ``c``, and one row per action for each task cohort it belongs to.
TASK_ACTIONS = """tasks AS (
    SELECT task_id, CASE WHEN json_valid(params) THEN params END::JSON AS c,
        coalesce(json_type(c) = 'OBJECT', false)
        AND list_bool_and([coalesce(json_type(c, '$.' || name), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            FOR name IN ['startAge', 'endAge']])
        AND list_bool_and([coalesce(json_type(c, '$.' || name), 'NULL') IN ('NULL', 'VARCHAR')
            FOR name IN ['startDate', 'endDate', 'professionals', 'city', 'gender', 'keywords', 'categoryIds',
                'targetPageFlow']]) AS usable
    FROM task_condition
), bounds AS MATERIALIZED (
    SELECT task_id, c, nullif(c ->> 'startDate', '') AS d0, nullif(c ->> 'endDate', '') AS d1,
        nullif(try_cast(c ->> 'startAge' AS HUGEINT), 0) AS a0, nullif(try_cast(c ->> 'endAge' AS HUGEINT), 0) AS a1
    FROM tasks WHERE usable
), task_actions AS (
    SELECT task_id, a.*, professional, gender FROM bounds, user_visit_action a JOIN user_info USING (user_id)
    WHERE (d0 IS NULL OR action_date >= d0) AND (d1 IS NULL OR action_date <= d1)
        AND (a0 IS NULL OR age >= a0) AND (a1 IS NULL OR age <= a1)
)"""
