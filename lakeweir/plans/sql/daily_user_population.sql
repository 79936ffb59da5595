-- uses: user_versions
WITH calendar AS (
    SELECT unnest(generate_series(min(epoch_ms(ts_ms))::DATE, max(epoch_ms(ts_ms))::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM user_versions
), states AS (
    SELECT date, id, arg_max(op, version_no) <> 'd' AS live,
           coalesce(arg_max(op, version_no) FILTER (epoch_ms(ts_ms)::DATE < date) <> 'd', false) AS was_live
    FROM calendar JOIN user_versions ON epoch_ms(ts_ms)::DATE <= date
    GROUP BY date, id
)
SELECT date AS calendar_date, count(*) FILTER (live) AS live_users,
       count(*) FILTER (live AND NOT was_live) AS added_users, count(*) FILTER (was_live AND NOT live) AS removed_users
FROM states
GROUP BY date
