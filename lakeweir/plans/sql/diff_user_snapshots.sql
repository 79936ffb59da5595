-- uses: last_lake_rows
WITH old AS (
    SELECT id, nome, sobrenome, idade, telefone, email, created_at, updated_at FROM last_lake_rows WHERE op <> 'd'
), new AS (
    SELECT * REPLACE (epoch_us(created_at) AS created_at, epoch_us(updated_at) AS updated_at) FROM usuario
)
SELECT coalesce(old.id, new.id) AS id,
       CASE WHEN old.id IS NULL THEN 'c' WHEN new.id IS NULL THEN 'd' ELSE 'u' END AS op,
       old.nome AS old_nome, old.sobrenome AS old_sobrenome, old.idade AS old_idade, old.telefone AS old_telefone,
       old.email AS old_email, old.created_at AS old_created_at, old.updated_at AS old_updated_at,
       new.nome AS new_nome, new.sobrenome AS new_sobrenome, new.idade AS new_idade, new.telefone AS new_telefone,
       new.email AS new_email, new.created_at AS new_created_at, new.updated_at AS new_updated_at
FROM old FULL JOIN new ON old.id = new.id
WHERE old IS DISTINCT FROM new
