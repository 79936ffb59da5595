SELECT split_part(file_path, '/', 2) AS run_id, split_part(file_path, '/', 3) AS kind,
       try_cast(split_part(file_path, '/', 4) AS BIGINT) AS batch_no, modified_at,
       string_split(file_text, chr(10)) AS lines
FROM checkpoint_files
WHERE regexp_full_match(file_path, 'checkpoint/[^/]+/(metadata|(offsets|commits)/(0|[1-9][0-9]{0,17}))')
