-- uses: daily_user_changes
SELECT * FROM daily_user_changes
