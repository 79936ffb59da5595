-- uses: user_changes
SELECT * FROM user_changes
