-- uses: user_versions
SELECT * EXCLUDE (version_no) FROM user_versions QUALIFY version_no = max(version_no) OVER (PARTITION BY id)
