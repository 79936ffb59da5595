-- uses: unfit_values
SELECT *, false AS inserted FROM usuario
UNION ALL
SELECT id, nome, sobrenome, try_cast(idade AS INTEGER), telefone, email,
       coalesce(try_cast(created_at AS TIMESTAMP), TIMESTAMP '2024-03-12 06:00:00'),
       coalesce(try_cast(updated_at AS TIMESTAMP), TIMESTAMP '2024-03-12 06:00:00'), true
FROM usuario_loads ANTI JOIN unfit_values USING (line_id) ANTI JOIN usuario USING (id)
WHERE id IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY id)
