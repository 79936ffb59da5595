-- uses: last_versions, last_lake_rows
SELECT new.id,
       old.nome AS old_nome, old.sobrenome AS old_sobrenome, old.idade AS old_idade, old.telefone AS old_telefone,
       old.email AS old_email, old.created_at AS old_created_at, old.updated_at AS old_updated_at,
       old.op AS old_op, old.ts_ms AS old_ts_ms,
       new.nome AS new_nome, new.sobrenome AS new_sobrenome, new.idade AS new_idade, new.telefone AS new_telefone,
       new.email AS new_email, new.created_at AS new_created_at, new.updated_at AS new_updated_at,
       new.op AS new_op, new.ts_ms AS new_ts_ms
FROM last_versions AS new LEFT JOIN last_lake_rows AS old ON old.id = new.id
WHERE new.origin = 'topic'
