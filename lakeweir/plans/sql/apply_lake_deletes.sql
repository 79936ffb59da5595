-- uses: last_versions
SELECT * FROM lake_usuarios WHERE op <> 'd' AND id NOT IN (SELECT id FROM last_versions WHERE op = 'd')
