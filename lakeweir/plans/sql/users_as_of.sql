-- uses: user_versions
SELECT as_of, id, nome, sobrenome, idade, telefone, email, created_at, updated_at, ts_ms
FROM (SELECT *, unnest(['2024-01-01', '2024-02-10', '2024-03-01']::TIMESTAMP[]) AS as_of FROM user_versions)
WHERE ts_ms <= epoch_ms(as_of)
QUALIFY version_no = max(version_no) OVER (PARTITION BY as_of, id) AND op <> 'd'
