-- uses: daily_user_changes
SELECT * FROM daily_user_changes QUALIFY ts_ms = max(ts_ms) OVER (PARTITION BY id) AND op <> 'd'
